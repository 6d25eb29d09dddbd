"""Quarantine order lines that would fail a load so they can be repaired."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from salesmart.operators.quality import quarantine_reasons
from salesmart.sources.releases import Release, open_release

ACCEPTED_LINES = "accepted_lines"
QUARANTINED_LINES = "quarantined_lines"


def quarantine(lines: DataFrame, root: str) -> Release:
    """Publish valid lines unchanged and quarantine the rest with an added ``reasons`` column.

    Validation is row-level, so conflicts between accepted lines can still fail a load.
    """
    validated = lines.withColumn("reasons", quarantine_reasons())
    draft = open_release(lines.sparkSession, root).draft()
    draft.replace(
        {
            ACCEPTED_LINES: validated.filter(isnull("reasons")).drop("reasons"),
            QUARANTINED_LINES: validated.filter(isnotnull("reasons")),
        }
    )
    output_count = (
        draft.read(ACCEPTED_LINES)
        .unionByName(draft.read(QUARANTINED_LINES).drop("reasons"))
        .count()
    )
    if output_count != (input_count := lines.count()):
        raise RuntimeError(
            f"{input_count} lines went into the quarantine job but {output_count} came out"
        )
    return draft.publish()
