"""Small diagnostic reports produced alongside a job's main output."""

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.session import run_concurrently

log = logging.getLogger(__name__)

_SCHEMA = pa.schema(
    {
        "finding": pa.string(),
        "position": pa.int32(),
        "field": pa.string(),
        "value": pa.string(),
    }
)


def report_findings(job_name: str, findings: Mapping[str, DataFrame]) -> DataFrame:
    """Collect summaries or top-n lists concurrently and return them as one long-format table.

    The table has one ``value`` per ``finding``, row ``position`` and ``field``. It is registered as
    the temporary view ``<job_name>_findings``, and the collected rows are also logged.
    """
    spark = next(iter(findings.values())).sparkSession
    records = []
    results = run_concurrently(
        spark, [finding.collect for finding in findings.values()]
    )
    for title, rows in zip(findings, results):
        for position, row in enumerate(rows, start=1):
            fields = row.asDict().items()
            log.info(
                "%s: %s", title, ", ".join(f"{name}={value}" for name, value in fields)
            )
            for name, value in fields:
                text = None if value is None else str(value)
                records.append(dict(zip(_SCHEMA.names, (title, position, name, text))))
    table = spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))
    table.createOrReplaceTempView(f"{job_name}_findings")
    return table
