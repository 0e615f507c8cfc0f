"""The login route, answered for a whole log of logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.operators.lookups import lookup_ong_names
from casebook.schemas import LOGIN_FIELDS
from casebook.session import materialize
from casebook.sources.requests import land_log
from casebook.sources.tables import Registry


def answer_logons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every distinct login to the NGO's name, or report that no NGO
    has the submitted id.  Only a JSON string counts as a login."""
    reg = Registry(spark, tables_dir)
    # Landed once: the bodies are parsed a single time, not again inside the
    # filters that split hot logins from the rest.
    logins = materialize(land_log(reg.table("logons"), LOGIN_FIELDS, string_only=True), "logons-landed")
    return lookup_ong_names(logins, reg.ongs())


LOGON_ANSWERS_SQL = """
WITH r AS (SELECT DISTINCT request_id, body FROM logons),
p AS (SELECT request_id, body, try(json(body)) AS j FROM r),
l AS (
  SELECT request_id,
         body IS NULL OR j IS NULL OR json_type(j) <> 'OBJECT' AS malformed,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.login') = 'VARCHAR'
              THEN json_extract_string(j, '$.login') END AS login
  FROM p)
SELECT l.request_id,
       CASE WHEN l.malformed THEN 'malformed' WHEN o.id IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status,
       CASE WHEN NOT l.malformed THEN o.name END AS name
FROM l LEFT JOIN ongs o ON o.id = l.login
"""
