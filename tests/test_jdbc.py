"""The JDBC reader's column types; reading and writing need a database and
are not exercised here."""

from casebook.schemas import INCIDENTS, ONGS
from casebook.sources.jdbc import _ddl


def test_custom_schema_keeps_ids_as_text_and_amounts_exact():
    assert _ddl(ONGS) == "id STRING, name STRING, email STRING, whatsapp STRING, city STRING, uf STRING"
    assert _ddl(INCIDENTS) == "id BIGINT, title STRING, description STRING, value DECIMAL(8,2), ong_id STRING"
