"""Ranges of case ids reserved in shared storage, so that jobs that run at the
same time never issue the same id.

A job claims a range by creating a file that names it, and then looks for other
claims to any of its ids.  If there is one, it withdraws and tries again a little
later.  Of two jobs that want the same ids, the one that creates its file last
always sees the other's, so they never both keep theirs; this needs no locks, and
no more of the storage than that a file is listed once it was created.
"""

from __future__ import annotations

import random
import time
import uuid

from pyspark.sql import SparkSession


def reserve_ids(spark: SparkSession, folder: str, count: int, after: int) -> int:
    """Reserve ``count`` successive ids above ``after`` and above all ids reserved
    in ``folder`` so far; returns the first.  A withdrawn claim may leave a gap."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(folder))

    def claims() -> list[tuple[int, int, str]]:
        names = [status.getPath().getName() for status in files.listStatus(path(folder))]
        return [(int(first), int(last), run) for first, last, run in (name.split("-") for name in names)]

    run = uuid.uuid4().hex
    while True:
        first = max([after, *(last for _, last, _ in claims())]) + 1
        last = first + count - 1
        claim = path(f"{folder}/{first}-{last}-{run}")
        files.create(claim, False).close()
        if not any(a <= last and b >= first for a, b, other in claims() if other != run):
            return first
        files.delete(claim, False)
        time.sleep(random.uniform(0.01, 0.2))
