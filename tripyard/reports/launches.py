"""Reports on the decoded launch, rocket and crew collections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.temporal import parse_iso_instant
from tripyard.operators.components import connected_components
from tripyard.operators.joins import lookup_join
from tripyard.operators.merging import union_all
from tripyard.operators.nested import flatten
from tripyard.operators.ordering import number_rows
from tripyard.runtime import checkpoint


def flatten_launch_records(launches: DataFrame) -> DataFrame:
    """Flatten each launch into one row, parsing valid ``date_utc`` values as timestamps."""
    return flatten(launches).withColumn("date_utc", parse_iso_instant("date_utc"))


def payloads(launches: DataFrame, *kept: str) -> DataFrame:
    """Explode launches into one row per payload, with any ``kept`` columns selected first."""
    return launches.selectExpr(
        *kept, "explode(payloads) as id", "id as launch_id", "flight_number"
    )


def yearly_rocket_stats(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    """Compute launches, success rate, distinct payloads and booster landings per rocket and year."""
    launch_payloads = _filter_flown(launches).selectExpr(
        "rocket as rocket_id",
        "year(launched_at) as launch_year",
        "success",
        "array_size(filter(cores, core -> core.landing_success)) as landings",
        "posexplode_outer(payloads) as (position, payload)",
    )
    # Take launch-level metrics from the first payload row only, to avoid double counting.
    is_first_row = "coalesce(position, 0) = 0"
    yearly_stats = launch_payloads.groupBy("rocket_id", "launch_year").agg(
        F.expr(f"count_if({is_first_row}) as num_launches"),
        F.expr(f"avg(if({is_first_row}, int(success), null)) as success_rate"),
        F.count_distinct("payload").alias("num_payloads"),
        F.expr(f"sum(if({is_first_row}, coalesce(landings, 0), 0)) as num_landings"),
    )
    rocket_names = rockets.selectExpr("id as rocket_id", "name as rocket_name")
    return yearly_stats.join(rocket_names, "rocket_id", "left").select(
        "rocket_id", "launch_year", "rocket_name", *yearly_stats.columns[2:]
    )


def core_flights(launches: DataFrame) -> DataFrame:
    """Number each booster's flights chronologically and compute the turnaround time in days."""
    flights = (
        _filter_flown(launches)
        .selectExpr(
            "explode(array_distinct(cores.core)) core_id", "id launch_id", "launched_at"
        )
        .filter("core_id is not null and launched_at is not null")
    )
    return number_rows(flights, ["core_id"], ["launched_at", "launch_id"]).selectExpr(
        *flights.columns,
        "int(position) as flight_no",
        "previous.launch_id as previous_launch_id",
        "datediff(date(launched_at), date(previous.launched_at)) as turnaround_days",
    )


def find_launch_families(launches: DataFrame) -> DataFrame:
    """Group launches into connected components linked by shared boosters or payloads."""
    launch_parts = union_all(
        _explode_distinct(launches, column)
        .toDF("launch_id", "part")
        .withColumn("kind", F.lit(column))
        for column in ("payloads", "cores.core")
    )
    # An edge to the part's first launch connects all its launches without generating every pair.
    edges = (
        _filter_shared_parts(launch_parts, ["kind", "part"])
        .filter("launch_id != first_launch")
        .selectExpr("launch_id as source", "first_launch as target")
    )
    components = connected_components(edges)
    families = components.groupBy("component").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    family_members = lookup_join(components, families, "component").withColumnRenamed(
        "node", "id"
    )
    return launches.join(family_members, "id", "left").selectExpr(
        "id as launch_id",
        "coalesce(family_id, id) as family_id",
        "coalesce(family_size, 1) as family_size",
    )


def find_integrity_violations(
    launches: DataFrame, rockets: DataFrame, crew: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys, crew assignments listed on only one side, and shared payloads."""
    key_columns = ["launch_id", "other_id"]
    launch_rockets = launches.selectExpr(
        "id as launch_id", "rocket as other_id"
    ).dropna()
    rocket_ids = rockets.selectExpr("id as other_id")
    launch_payloads = _explode_distinct(launches, "payloads").toDF(*key_columns)
    launch_crew = _explode_distinct(launches, "crew").toDF(*key_columns)
    crew_launches = _explode_distinct(crew, "launches").toDF("other_id", "launch_id")

    def classify_unmatched(
        pairs: DataFrame, targets: DataFrame, join_key: str, entity: str
    ) -> DataFrame:
        target_ids = targets.selectExpr(
            f"id as {join_key}", f"'missing_in_{entity}' as problem"
        )
        return lookup_join(pairs, target_ids, join_key, "left").fillna(
            f"unknown_{entity}", ["problem"]
        )

    unknown_rockets = lookup_join(launch_rockets, rocket_ids, "other_id", "left_anti")
    violations = [
        unknown_rockets.withColumn("problem", F.lit("unknown_rocket")),
        classify_unmatched(
            launch_crew.join(crew_launches, key_columns, "left_anti"),
            crew,
            "other_id",
            "crew",
        ),
        classify_unmatched(
            crew_launches.join(launch_crew, key_columns, "left_anti"),
            launches,
            "launch_id",
            "launch",
        ),
        _filter_shared_parts(launch_payloads, ["other_id"]).withColumn(
            "problem", F.lit("shared_payload")
        ),
    ]
    return union_all(df.select("problem", *key_columns) for df in violations)


def _filter_flown(launches: DataFrame) -> DataFrame:
    return launches.filter("upcoming is not true").withColumn(
        "launched_at", parse_iso_instant("date_utc")
    )


def _explode_distinct(df: DataFrame, array_column: str) -> DataFrame:
    """Explode ``array_column`` into one ``(id, item)`` row per distinct non-null element."""
    return df.select(
        "id", F.explode(F.array_distinct(array_column)).alias("item")
    ).dropna()


def _filter_shared_parts(launch_parts: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows for parts used by multiple launches, adding ``first_launch`` (the lowest id)."""
    part_stats = launch_parts.groupBy(*keys).agg(
        F.min("launch_id").alias("first_launch"), F.count("*").alias("num_users")
    )
    return lookup_join(
        launch_parts,
        checkpoint(part_stats.filter("num_users > 1").drop("num_users")),
        keys,
    )
