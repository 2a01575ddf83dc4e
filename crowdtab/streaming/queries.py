"""The streaming jobs as functions of a session and a folder of tables (see ``sources.folder``).

Each replays the folder's archived message log through its job, which stops and resumes on the way, and returns
what the job has written by the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtab import schemas
from crowdtab.scratch import scratch_folder
from crowdtab.sources.folder import TableFolder
from crowdtab.sources.store import TableStore
from crowdtab.sources.warehouse import MESSAGE_VERSIONS, Warehouse
from crowdtab.streaming import activity, lateness, loading, subjects

Job = Callable[..., StreamingQuery]
