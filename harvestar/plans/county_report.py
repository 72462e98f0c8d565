"""The county crop report as a stored table, kept up to date delivery by delivery.

Every delivery writes parts of its own and leaves all others as they are. A census delivery writes
its rows. A delivery of geocoder replies writes the rows of the counties whose coordinates it changes
once more. The rows that these replace stay in their parts, and readers leave them out, as each county
names the delivery that moved it last. So a delivery writes no more than it changes.

Deliveries are numbered, and a log has a row for each that was finished. One that was stopped is
repeated and writes the same parts again; until then, readers see the report without it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.functions import strip_ws
from harvestar.operators.keys import sized_broadcast
from harvestar.plans import census, geocode
from harvestar.sources.store import TableStore
from harvestar.sources.tables import read_table, with_source_row_id

REPORT, COUNTIES, LOG = "county_report", "county_places", "county_report_log"
COUNTY = ["state_fips_code", "county_code"]
PART = ["load", "placed"]  # the steps that added the rows and that wrote their coordinates
# places is the step that wrote the counties' current coordinates.
LOG_SCHEMA = "delivery STRING, added BIGINT, changed BIGINT, amount DOUBLE, places INT, step INT"


class CountyReport:
    """The stored report of one store, with the lookups that it is built from."""

    def __init__(self, store: TableStore, states: DataFrame, counties: DataFrame, industries: DataFrame):
        self.store, self.states, self.industries = store, states, industries
        self.log = {r.step: r for r in store.read(LOG, LOG_SCHEMA).collect()}  # a row per delivery
        self.places = self.log[max(self.log)].places if self.log else 0
        if not self.log:
            place = geocode.county_locations(counties, states).select(*COUNTY, "place")
            self._store_places(counties.select(*geocode.COUNTY_COLUMNS).join(place, COUNTY, "left").withColumns(
                {"answered_at": F.lit(None).cast("timestamp_ntz"), "moved_in": F.lit(0)}), 0)

    def _store_places(self, counties: DataFrame, step: int) -> None:
        self.store.append(counties, COUNTIES, partition=f"step={step}")

    def _counties(self, step: int) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.store.path(COUNTIES)}/step={step}")

    def deliver(self, step: int, name: str, dump: DataFrame | None = None, replies: DataFrame | None = None) -> None:
        """Brings the report up to date with a delivery: rows of the census dump with a ``row_id``
        that no other row has, which the report keeps as id, or geocoder replies. Steps count up
        from 1; a finished one changes nothing when it is repeated."""
        if step in self.log:
            return
        added, changed, amount = 0, 0, None
        if dump is not None:
            added, amount = self._add_facts(step, dump)
        if replies is not None:
            changed = self._locate(step, replies)
            self.places = step
        row = (name, added, changed, amount, self.places)
        done = self.store.spark.createDataFrame([row], LOG_SCHEMA.rsplit(",", 1)[0]).coalesce(1)
        self.store.append(done, LOG, partition=f"step={step}")
        self.log[step] = row

    def _add_facts(self, step: int, dump: DataFrame) -> tuple[int, float | None]:
        counties = self._counties(self.places)
        facts = census.crop_totals_from_rows(census.kept_rows(dump, census.COUNTY, counties), self.industries, census.COUNTY,
                                             self.states, counties, keep=COUNTY)
        self.store.append(facts.hint("rebalance"), REPORT, partition=f"load={step}/placed={self.places}")
        return tuple(self.store.read(REPORT).where(F.col("load") == step).agg(F.count(F.lit(1)), F.sum("value")).first())

    def _current(self, step: int) -> DataFrame:
        """The stored rows of deliveries up to ``step`` that have their county's present coordinates."""
        moved = self._counties(self.places).where("moved_in > 0").select(*[F.col(c).alias(f"_{c}") for c in COUNTY], "moved_in")
        rows = self.store.read(REPORT).where((F.col("load") <= step) & (F.col("placed") <= self.places))
        replaced = [F.col(c) == F.col(f"_{c}") for c in COUNTY] + [F.col("placed") < F.col("moved_in")]
        return rows.join(sized_broadcast(moved), replaced, "left_anti")

    def _locate(self, step: int, replies: DataFrame) -> int:
        """Sets the coordinates of places with a later reply than before; returns the changed report rows."""
        later = geocode.chosen_replies(replies).select("place", F.struct("latitude", "longitude").alias("_now"), "requested_at")
        is_later = F.col("requested_at").isNotNull() & (F.col("answered_at").isNull() | (F.col("requested_at") > F.col("answered_at")))
        old = F.struct("latitude", "longitude")
        new = F.when(is_later, F.col("_now")).otherwise(old)
        self._store_places(self._counties(self.places).join(later, "place", "left").select(
            *COUNTY, "county_description", new["latitude"].alias("latitude"), new["longitude"].alias("longitude"), "place",
            F.when(is_later, F.col("requested_at")).otherwise(F.col("answered_at")).alias("answered_at"),
            F.when(old.eqNullSafe(new), F.col("moved_in")).otherwise(step).alias("moved_in")), step)
        moved = self._counties(step).where(F.col("moved_in") == step).select(*COUNTY, "latitude", "longitude")
        if moved.isEmpty() or not self.store.exists(REPORT):
            return 0
        rows = self._current(step).drop("latitude", "longitude", "placed").join(sized_broadcast(moved), COUNTY)
        self.store.replace_parts(rows.withColumn("placed", F.lit(step)), REPORT, PART)
        return self.store.read(REPORT).where(F.col("placed") == step).count()

    def rows(self) -> DataFrame:
        """The report, in the columns of the county crop totals view."""
        return self._current(max(self.log, default=0)).drop(*PART, *COUNTY)

    def history(self) -> DataFrame:
        """What each delivery added and changed, and the report's rows and sum after it."""
        so_far = Window.orderBy("step")  # a row per delivery
        return self.store.read(LOG, LOG_SCHEMA).select(
            "step", "delivery", "added", "changed", F.sum("added").over(so_far).alias("rows"), F.sum("amount").over(so_far).alias("total"))


def deliveries(dump: DataFrame, replies: DataFrame) -> Iterable[tuple[str, Mapping[str, DataFrame]]]:
    """Names and rows of the deliveries that the tables came in: census years, then days of replies."""
    years: dict[str, list[str]] = {}
    for text, year in dump.select("year", strip_ws("year")).distinct().collect():
        years.setdefault(year, []).append(text)
    for year in sorted(years):
        yield year, {"dump": dump.where(F.col("year").isin(years[year]))}
    day = F.to_date("requested_at")
    for found in sorted(r[0] for r in replies.select(day).distinct().collect()):
        yield str(found), {"replies": replies.where(day == F.lit(found))}


def maintain_county_report(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the stored county report from one delivery after another, each census year and each day
    of geocoder replies, and tells what each of them changed."""
    read = lambda name: read_table(spark, folder, name)
    report = CountyReport(TableStore.fresh(spark, "county-report"), read("state_codes"), read("county_codes"),
                          census.load_industry_codes(read("industry_sheet")))
    for step, (name, rows) in enumerate(deliveries(with_source_row_id(read("census_dump")), read("geocode_replies")), 1):
        report.deliver(step, name, **rows)
    return report.history()
