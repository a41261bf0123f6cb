"""Audit extracted loads before allowing them to overwrite the stored tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.jobs.extract import Extractions
from tripyard.jobs.ingest import (
    DerivedTables,
    replace_with_latest,
    read_stored_load_ids,
)
from tripyard.jobs.inventory import row_counts
from tripyard.operators.merging import union_all
from tripyard.runtime import checkpoint
from tripyard.sinks.dataset import Dataset, ReplacePartitions

AUDITS = "audits"
AUDIT_FAILURES = "refusals"


class RefusedLoad(Exception):
    """Raised when a load fails its audit. The raw dataset's ``refusals`` table lists all failures."""

    def __init__(
        self, load_id: int, empty_tables: list[str], num_failed_urls: int
    ) -> None:
        reasons = (
            [f"lost a page at {num_failed_urls} of its urls"] if num_failed_urls else []
        )
        reasons += (
            [f"has no rows for {', '.join(empty_tables)}"] if empty_tables else []
        )
        super().__init__(f"Load {load_id} {' and '.join(reasons)}.")
        self.load_id = load_id
        self.empty_tables = empty_tables
        self.failed_urls = num_failed_urls


def enforce_audit(
    extractions: Extractions,
    load_id: int,
    resources: Sequence[str],
    derived: DerivedTables,
) -> None:
    """Raise :class:`RefusedLoad` if the load has a failed URL or an expected table is empty.
    Audit metrics and any failure reasons are always written to the raw dataset."""
    raw_dataset = extractions.dataset
    audit_df = checkpoint(extractions.audit(resources, derived, [load_id]))
    empty_tables_df = audit_df.filter("num_rows = 0").selectExpr(
        "load_id", "table_name as empty_table"
    )
    failed_urls_df = extractions.urls([load_id]).filter("not succeeded")
    failures_df = union_all(
        [empty_tables_df, failed_urls_df.selectExpr("load_id", "url as failed_url")]
    )
    raw_dataset.commit(
        {
            name: ReplacePartitions(df, "load_id", partitions=[load_id])
            for name, df in ((AUDITS, audit_df), (AUDIT_FAILURES, failures_df))
        }
    )
    if str(load_id) not in raw_dataset.partitions(AUDIT_FAILURES):
        return
    stored_failures_df = raw_dataset.read(AUDIT_FAILURES).filter(
        F.col("load_id") == load_id
    )
    empty_tables, num_failed_urls = stored_failures_df.agg(
        F.collect_set("empty_table"), F.count("failed_url")
    ).first()
    if empty_tables or num_failed_urls:
        raise RefusedLoad(load_id, sorted(empty_tables), num_failed_urls)


def accepted_loads(extractions: Extractions) -> list[int]:
    """Return the sorted IDs of loads that have passed :func:`enforce_audit`."""
    raw_dataset = extractions.dataset
    if AUDITS not in raw_dataset.tables:
        return []
    return sorted(
        map(
            int, raw_dataset.partitions(AUDITS) - raw_dataset.partitions(AUDIT_FAILURES)
        )
    )


def replace_if_audited(
    extractions: Extractions,
    dataset: Dataset,
    load_id: int,
    resources: Sequence[str],
    derived: DerivedTables,
) -> None:
    """Overwrite all tables with a load only if it passes :func:`enforce_audit`."""
    enforce_audit(extractions, load_id, resources, derived)
    replace_with_latest(extractions, dataset, derived, [load_id])


def audit_against_stored(
    extractions: Extractions,
    dataset: Dataset,
    load_id: int,
    tables: Collection[str] | None = None,
) -> DataFrame:
    """Compare an audited load's row counts with the stored row counts for each expected table.

    If ``tables`` is given, only those tables are read and reported.
    """
    audit_df = extractions.dataset.read(AUDITS).filter(F.col("load_id") == load_id)
    if tables is not None:
        audit_df = audit_df.filter(F.col("table_name").isin(list(tables)))
    counts_df = row_counts(dataset, tables)
    stored_counts_df = counts_df.groupBy("table_name").agg(
        F.sum("num_rows").alias("stored_rows")
    )
    return audit_df.join(stored_counts_df, "table_name", "left").select(
        "load_id",
        "table_name",
        F.col("num_rows").alias("extracted_rows"),
        F.lit(load_id in accepted_loads(extractions)).alias("accepted"),
        F.zeroifnull("stored_rows").alias("stored_rows"),
        F.lit(max(read_stored_load_ids(dataset), default=None))
        .cast("bigint")
        .alias("stored_load_id"),
    )
