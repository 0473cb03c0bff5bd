"""One run's view of the trip tables: each layer is built once and shared.

Jobs ask the context for the layer they need; building the trusted layer
fits the outlier fences once, and every later layer reuses that plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.operators.kpis import efficiency_kpis, kpi_eligible
from cabmetrics.operators.ranking import top_k
from cabmetrics.operators.zones import checked_lookup
from cabmetrics.plans import layers as L
from cabmetrics.sources.checks import require_ok, require_stored
from cabmetrics.sources.readers import missing_token_to_null, read_taxi_trips, read_zone_lookup, table_path
from cabmetrics.sources.schemas import REQUIRED_ZONE_FIELDS, TAXI_TRIPS_SCHEMA, TRIP_COLUMN_ALIASES, ZONES_SCHEMA


class TripContext:
    """Layers of the warehouse trip table ``taxi_trips`` in ``tables_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        exact: bool = True,
        trips_table: str = "taxi_trips",
        zones_table: str = "zones",
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.rules = rules
        self.exact = exact
        self.trips_table = trips_table
        self.zones_table = zones_table

    @cached_property
    def trips(self) -> DataFrame:
        """Every delivered row, any year."""
        path = table_path(self.tables_dir, self.trips_table)
        require_stored(self.spark, path, self.trips_table)
        return read_taxi_trips(self.spark, path)

    @cached_property
    def zones(self) -> DataFrame:
        return checked_lookup(read_zone_lookup(self.spark, table_path(self.tables_dir, self.zones_table)))

    @cached_property
    def raw(self) -> DataFrame:
        return L.raw_year(self.trips, self.rules)

    @cached_property
    def cleaning(self) -> L.CleanedTrips:
        return L.clean_trips(self.raw, self.zones, rules=self.rules, exact=self.exact)

    @cached_property
    def trusted(self) -> DataFrame:
        return L.select_columns(self.cleaning.trusted, L.trusted_columns(self.trips))

    @cached_property
    def refined(self) -> DataFrame:
        return L.refine(self.trusted, self.rules)

    @cached_property
    def eligible(self) -> DataFrame:
        """Refined trips eligible for the zone KPIs (Zone and Borough present)."""
        return kpi_eligible(self.refined, self.rules)

    @cached_property
    def zone_efficiency(self) -> DataFrame:
        return efficiency_kpis(self.eligible, ["Zone", "Borough"])

    def top_zones(self) -> DataFrame:
        order = [F.round("avg_fare_per_mile", 9).desc_nulls_last(), F.col("Zone").asc(), F.col("Borough").asc()]
        return top_k(self.zone_efficiency, order, self.rules.top_k)


def typed_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the columns and types of ``schema``; optional columns it lacks are NULL."""
    return df.select(
        *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


class NamedTableContext(TripContext):
    """The same layers from trips and zones found by table name, in whatever format they are stored."""

    def __init__(self, spark: SparkSession, trips_table: str, zones_table: str, rules: CleaningRules = DEFAULT_RULES):
        super().__init__(spark, "", rules, trips_table=trips_table, zones_table=zones_table)

    @cached_property
    def trips(self) -> DataFrame:
        stored = self.spark.table(self.trips_table)
        require_ok(self.trips_table, stored.schema)
        return typed_columns(L.rename_aliases(stored, TRIP_COLUMN_ALIASES), TAXI_TRIPS_SCHEMA)

    @cached_property
    def zones(self) -> DataFrame:
        stored = self.spark.table(self.zones_table)
        require_ok(self.zones_table, stored.schema, REQUIRED_ZONE_FIELDS)
        return checked_lookup(missing_token_to_null(typed_columns(stored, ZONES_SCHEMA)))
