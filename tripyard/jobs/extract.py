"""First ingestion stage: land each load's raw responses and audit them for completeness."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import union_all
from tripyard.runtime import spread, stage
from tripyard.sinks.dataset import Dataset, Replace, ReplacePartitions
from tripyard.sources.pages import (
    ALL_RECORD_FIELDS,
    PAGE_KEY,
    PARSED_PAGES_SCHEMA,
    deduplicate_valid_pages,
    explode_page_records,
    parse_pages,
    split_response_bodies,
    summarize_url_outcomes,
)

logger = logging.getLogger(__name__)

RAW_RESPONSES = "raw_responses"
PAGES = "pages"
URLS = "urls"
RAW_RECORDS = "raw_records"
FAILED_URLS = "failed_urls"

_URL_SCHEMA = "load_id bigint, url string, resource string, succeeded boolean, unparsed array<int>"


class DerivedTable(NamedTuple):
    """A table derived by applying ``function`` to the rows of the ``parent`` collection."""

    parent: str
    function: Callable[[DataFrame], DataFrame]


class Extractions:
    """Raw responses, parsed pages and per-URL outcomes for all loads.

    Pages are parsed once and shared by all readers. Methods that accept ``loads`` filter to those
    load IDs and read all loads by default.
    """

    def __init__(self, dataset: Dataset) -> None:
        self.dataset = dataset

    def land(self, responses_df: DataFrame) -> "Extractions":
        """Store the pages of each load in the response log that has not yet fully landed."""
        pending_df = responses_df
        if URLS in self.dataset.tables:
            complete_loads_df = self._outcomes().filter("is_complete").select("load_id")
            pending_df = lookup_join(
                responses_df, complete_loads_df, "load_id", "left_anti"
            )
        pages_df = deduplicate_valid_pages(split_response_bodies(spread(pending_df)))
        # Sort so that Parquet statistics allow data skipping when filtering by resource.
        pages_df = pages_df.sortWithinPartitions("load_id", "resource")
        self.dataset.commit(
            {
                RAW_RESPONSES: ReplacePartitions(pending_df, "load_id"),
                PAGES: ReplacePartitions(parse_pages(pages_df), "load_id"),
            }
        )
        # Only this second commit marks a load as landed. Reuse the stored pages to avoid reparsing.
        stored_pages_df = self.dataset.read(PAGES).select(*PAGE_KEY, "unparsed")
        self.dataset.commit(
            {
                URLS: ReplacePartitions(
                    summarize_url_outcomes(pending_df, stored_pages_df), "load_id"
                )
            }
        )
        return self

    def urls(self, loads: Sequence[int] | None = None) -> DataFrame:
        """Return each load's URLs, with ``succeeded`` set if any attempt was successful."""
        return _filter_by_loads(self.dataset.read(URLS, _URL_SCHEMA), loads)

    def loads(self, complete_only: bool = True) -> list[int]:
        """Return the sorted IDs of landed loads, by default only those with no failed URLs."""
        outcomes = self._outcomes().collect()
        for load_id, _, num_unparsed in outcomes:
            if num_unparsed:
                logger.warning(
                    "Load %d has %d records too large to parse.", load_id, num_unparsed
                )
        return sorted(
            load_id
            for load_id, is_complete, _ in outcomes
            if is_complete or not complete_only
        )

    def records(
        self,
        loads: Sequence[int] | None = None,
        parts: Sequence[str] = ALL_RECORD_FIELDS,
    ) -> DataFrame:
        """Return each record as a variant (``record``) and as raw JSON (``record_json``).

        Record fields omitted from ``parts`` are not read from storage.
        """
        return explode_page_records(
            _filter_by_loads(self.dataset.read(PAGES, PARSED_PAGES_SCHEMA), loads),
            parts,
        )

    def unparsed_records(self, loads: Sequence[int] | None = None) -> DataFrame:
        """Return the ``url`` and ``record_index`` of records over the variant depth or size limit.

        Their raw JSON is preserved, but they produce rows without values in downstream tables.
        """
        return self.urls(loads).selectExpr(
            *PAGE_KEY, "explode(unparsed) as record_index"
        )

    def audit(
        self,
        resources: Sequence[str],
        derived: Mapping[str, DerivedTable],
        loads: Sequence[int] | None = None,
    ) -> DataFrame:
        """Check, per load, that each expected table is non-empty and has no missing pages."""
        table_dfs = [
            self.records(loads, parts=()).filter(
                F.col("resource").isin(list(resources))
            )
        ]
        for name, df in build_derived_tables(self.records(loads), derived).items():
            table_dfs.append(df.withColumn("resource", F.lit(name)))
        group_keys = ["load_id", "table_name"]
        extracted_df = union_all(
            df.select("load_id", "resource").toDF(*group_keys) for df in table_dfs
        )

        parents = [*resources, *(table.parent for table in derived.values())]
        parent_by_table = F.map_from_arrays(
            F.lit([*resources, *derived]), F.lit(parents)
        )
        table_urls_df = self.urls(loads).select(
            "*", F.explode(parent_by_table).alias("table_name", "parent")
        )
        return (
            union_all([table_urls_df, extracted_df.withColumn("is_row", F.lit(True))])
            .groupBy(*group_keys)
            .agg(
                F.expr("count_if(is_row) as num_rows"),
                F.expr("count_if(resource = parent) as num_urls"),
                F.expr(
                    "count_if(resource = parent and not succeeded) as num_failed_urls"
                ),
                # An interrupted land() call can leave a load with pages but no URL rows.
                F.expr("count(parent) > 0 as is_landed"),
            )
            .filter("is_landed")
            .drop("is_landed")
            .withColumn("table_ok", F.expr("num_rows > 0 and num_failed_urls = 0"))
            .withColumn(
                "load_ok", F.bool_and("table_ok").over(Window.partitionBy("load_id"))
            )
        )

    def _outcomes(self) -> DataFrame:
        agg_exprs = (
            "bool_and(succeeded) as is_complete",
            "sum(array_size(unparsed)) as unparsed",
        )
        return self.urls().groupBy("load_id").agg(*map(F.expr, agg_exprs))


def build_derived_tables(
    records_df: DataFrame, derived: Mapping[str, DerivedTable]
) -> dict[str, DataFrame]:
    """Apply each table's transform to its parent records. Transforms must preserve ``load_id``."""
    return {
        name: transform(records_df.filter(F.col("resource") == parent))
        for name, (parent, transform) in derived.items()
    }


def export_records(responses_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Store and return the raw JSON records, partitioned by resource. Also store failed URLs."""
    pages_df = stage(
        deduplicate_valid_pages(split_response_bodies(spread(responses_df)))
    )
    records_df = pages_df.select("*", F.inline("objects")).selectExpr(
        "load_id",
        "resource",
        "response_id",
        "position as record_index",
        "id as record_id",
        "num_fields",
        "source as record_json",
    )
    outcomes_df = summarize_url_outcomes(responses_df, pages_df.select(*PAGE_KEY))
    failed_urls_df = outcomes_df.filter("not succeeded").drop("succeeded")
    dataset.commit(
        {
            RAW_RECORDS: Replace(records_df, "resource"),
            FAILED_URLS: Replace(failed_urls_df),
        }
    )
    return dataset.read(RAW_RECORDS)


def _filter_by_loads(df: DataFrame, loads: Sequence[int] | None) -> DataFrame:
    return df if loads is None else df.filter(F.col("load_id").isin(list(loads)))
