"""Change-window control: read starts, capture ends, report, seed and advance.

The control table holds one ``last_successful_watermark`` per
``(pipeline_name, source_name)``.  A run reads the starts, freezes each end at
the source's current greatest stamp, and, only after every output and check
succeeded, moves the starts to the captured ends.  Bounds travel between Spark
and Python as epoch microseconds, so the driver's local time zone never
shifts them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import micros, utc_iso_text

REQUIRED_SOURCES = ("sales", "customer", "product")
_PIPELINE_NAME = re.compile(r"[A-Za-z0-9_.-]+")


class WatermarkError(ValueError):
    """A control-table fault that must stop a run before it reads any source."""


class InvalidPipelineName(WatermarkError):
    pass


class DuplicateControlRow(WatermarkError):
    pass


class MissingControlRow(WatermarkError):
    pass


class NullWatermark(WatermarkError):
    pass


class WindowEndBeforeStart(WatermarkError):
    pass


def validate_pipeline_name(pipeline: str) -> str:
    """Strip surrounding white space and require ``[A-Za-z0-9_.-]+`` in full."""
    name = (pipeline or "").strip()
    if not _PIPELINE_NAME.fullmatch(name):
        raise InvalidPipelineName(f"invalid pipeline name {pipeline!r}: must match [A-Za-z0-9_.-]+")
    return name


@dataclass(frozen=True)
class Windows:
    """The frozen change windows of one run: source -> (start, end] in epoch microseconds.

    Windows given by hand belong to a run outside the control table.
    """

    pipeline: str
    bounds: dict
    by_hand: bool = False

    def start(self, source: str) -> int:
        return self.bounds[source][0]

    def end(self, source: str) -> int:
        return self.bounds[source][1]

    def frame(self, spark: SparkSession) -> DataFrame:
        """The windows as a DataFrame: pipeline_name, source_name, watermark_start, watermark_end."""
        rows = [(self.pipeline, s, lo, hi) for s, (lo, hi) in sorted(self.bounds.items())]
        df = spark.createDataFrame(rows, "pipeline_name string, source_name string, s long, e long")
        return df.select(
            "pipeline_name",
            "source_name",
            F.timestamp_micros("s").alias("watermark_start"),
            F.timestamp_micros("e").alias("watermark_end"),
        )


def given_windows(pipeline: str, sales: tuple, customer: tuple, product: tuple) -> Windows:
    """Windows from six bounds given by hand: a start (excluded) and an end (included) for each source."""
    bounds = {}
    for source, window in zip(REQUIRED_SOURCES, (sales, customer, product), strict=True):
        if len(window) != 2 or None in window:
            raise WatermarkError(f"the {source} window needs a start and an end")
        start, end = (bound if isinstance(bound, int) else micros(bound) for bound in window)
        if end < start:
            raise WindowEndBeforeStart(f"the {source} window ends before it starts")
        bounds[source] = (start, end)
    return Windows(validate_pipeline_name(pipeline), bounds, by_hand=True)


def _start_profile(control: DataFrame, pipeline: str, sources) -> DataFrame:
    return (
        control.where((F.col("pipeline_name") == F.lit(pipeline)) & F.col("source_name").isin(list(sources)))
        .groupBy("source_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("last_successful_watermark").isNull()).alias("nulls"),
            F.max("last_successful_watermark").alias("watermark_start"),
        )
    )


def read_watermarks(control: DataFrame, pipeline: str, sources=REQUIRED_SOURCES) -> tuple[DataFrame, dict]:
    """Validated window starts of one pipeline.

    Fails, in this order, on a pipeline name outside ``[A-Za-z0-9_.-]+`` (after
    stripping), a required source with more than one row, a required source
    with no row, and a required source with a NULL watermark.  Rows of other
    sources are ignored; name matching is exact.  Returns the starts as a
    DataFrame (source_name, watermark_start) and as ``{source: micros}``.
    """
    name = validate_pipeline_name(pipeline)
    profile = _start_profile(control, name, sources)
    rows = {
        r["source_name"]: r
        for r in profile.select("source_name", "n", "nulls", F.unix_micros("watermark_start").alias("us")).collect()
    }
    dup = sorted(s for s, r in rows.items() if r["n"] > 1)
    if dup:
        raise DuplicateControlRow(f"pipeline {name!r} has more than one control row for source(s) {dup}")
    missing = sorted(s for s in sources if s not in rows)
    if missing:
        raise MissingControlRow(f"pipeline {name!r} has no control row for source(s) {missing}")
    nulls = sorted(s for s, r in rows.items() if r["nulls"] > 0)
    if nulls:
        raise NullWatermark(f"pipeline {name!r} has a NULL watermark for source(s) {nulls}")
    starts = {s: rows[s]["us"] for s in sources}
    return profile.select("source_name", "watermark_start"), starts


def source_high_water(sources: dict) -> DataFrame:
    """Greatest non-NULL ``source_updated_at`` per source; NULL when a source has none.

    ``sources`` maps source name to DataFrame.  One global aggregate per source
    (partial max in every task), stacked.
    """
    parts = [
        df.agg(F.max("source_updated_at").alias("max_updated_at")).select(
            F.lit(name).alias("source_name"), "max_updated_at"
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def capture_windows(control: DataFrame, pipeline: str, sources: dict) -> Windows:
    """Freeze each source's window: start from the control table, end at the source's greatest stamp.

    An empty source, or one with only NULL stamps, gives ``end = start``.  An
    end earlier than its start fails the run.  The starts are validated before
    any source is scanned.
    """
    name = validate_pipeline_name(pipeline)
    _, starts = read_watermarks(control, name, tuple(sources))
    highs = {
        r["source_name"]: r["us"]
        for r in source_high_water(sources).select("source_name", F.unix_micros("max_updated_at").alias("us")).collect()
    }
    bounds = {}
    for s, lo in starts.items():
        hi = highs.get(s)
        hi = lo if hi is None else hi
        if hi < lo:
            raise WindowEndBeforeStart(f"pipeline {name!r}: source {s!r} has its greatest stamp before the window start")
        bounds[s] = (lo, hi)
    return Windows(name, bounds)


def window_report(windows: DataFrame) -> DataFrame:
    """Windows as ISO-8601 UTC text with six fraction digits, ordered by source name."""
    return windows.select(
        "pipeline_name",
        "source_name",
        utc_iso_text("watermark_start").alias("watermark_start"),
        utc_iso_text("watermark_end").alias("watermark_end"),
    ).coalesce(1).sortWithinPartitions("source_name")


def bootstrap_watermarks(sources: dict, pipeline: str) -> DataFrame:
    """One control row per source at that source's current greatest stamp (NULL when none)."""
    name = validate_pipeline_name(pipeline)
    return source_high_water(sources).select(
        F.lit(name).alias("pipeline_name"),
        "source_name",
        F.col("max_updated_at").alias("last_successful_watermark"),
    )


def upsert_control(control: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace control rows with the same pipeline and source by ``rows``; add the rest."""
    keys = ["pipeline_name", "source_name"]
    kept = control.join(rows.select(*keys), keys, "left_anti")
    return kept.unionByName(rows.select(*control.columns))


def advance_watermarks(control: DataFrame, windows: DataFrame, success: bool) -> DataFrame:
    """The whole control table after a run.

    On success the rows of the run's pipeline and sources take the captured
    ends (never recomputed from the sources); every other row, repeats
    included, stays as it was.  On failure the table is returned unchanged.
    ``windows`` holds one row per source, a size fixed by the number of
    sources, so it is broadcast.
    """
    if not success:
        return control
    ends = F.broadcast(
        windows.select(
            F.col("pipeline_name").alias("_w_pipeline"),
            F.col("source_name").alias("_w_source"),
            F.col("watermark_end").alias("_w_end"),
        )
    )
    cond = (F.col("pipeline_name") == F.col("_w_pipeline")) & (F.col("source_name") == F.col("_w_source"))
    joined = control.join(ends, cond, "left")
    return joined.select(
        "pipeline_name",
        "source_name",
        F.when(F.col("_w_source").isNotNull(), F.col("_w_end"))
        .otherwise(F.col("last_successful_watermark"))
        .alias("last_successful_watermark"),
    )
