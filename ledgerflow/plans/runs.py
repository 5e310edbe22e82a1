"""The incremental sales pipeline: full refresh, incremental run, backfill, repair, resync and audit.

Storage is a folder convention over Parquet, with no table format:

``<root>/windows/run_id=<id>``
    the windows and run time a run captured, saved before it builds anything.
``<root>/tables/<relation>/run_id=<id>/attempt=<n>``
    a relation written whole: parking and summaries by every run, enriched
    sales by a full refresh or by ``compact``.
``<root>/batches/<relation>/run_id=<id>/attempt=<n>``
    the rows an incremental run merged into an enriched table.  A merge writes
    only these; readers put them over the last whole table.
``<root>/changes/<relation>/run_id=<id>/attempt=<n>``
    the rows that a resync added, changed or removed.
``<root>/checks/...`` and ``<root>/audit/...``
    the verdict of every declared check, and the audit row, of one attempt.
``<root>/control/run_id=<id>/attempt=<n>``
    the whole control table as published by that attempt.  The newest
    version names the run whose tables are current.  It is written after all
    tables and checks, so an attempt that fails or stops midway publishes nothing.
``<root>/finished/run_id=<id>``
    a mark written after the audit row of a published run.

Each relation is re-read after it is written, so lineage never grows across
runs and a recomputation cannot see sources that changed meanwhile.  A retry
of a stopped or failed run finds its saved windows (no finished mark) and
rebuilds with the same windows and run time; as every step is a pure
function of (prior published state, sources, windows, run time), the retry
converges to the uninterrupted result.  An attempt that was audited is never
written to again: the next one gets the next number.  One writer per root is
assumed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property, wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import micros, ts_literal
from ledgerflow.operators.changes import (
    affected_keys,
    apply_changes,
    dimension_impact,
    guard_unique_key,
    keys_in_window,
    latest_versions,
    recovered_keys,
    row_changes,
    stack_batches,
    upsert,
)
from ledgerflow.operators.conform import conform_customers, conform_products, conform_sales
from ledgerflow.operators.enrich import (
    customer_sales_batch,
    customer_sales_full,
    product_sales_batch,
    product_sales_full,
)
from ledgerflow.operators.keysets import KeySet
from ledgerflow.operators.lookups import lookup_flags, lookup_status
from ledgerflow.operators.parking import park_missing_customer, park_missing_product
from ledgerflow.operators.quality import declared_suite, observe_checks, observed_failures, run_checks
from ledgerflow.operators.summaries import customer_summary, product_summary
from ledgerflow.operators.watermarks import (
    Windows,
    advance_watermarks,
    bootstrap_watermarks,
    capture_windows,
    upsert_control,
)
from ledgerflow.session import configure, stored_once
from ledgerflow.sources.tables import SourceSet, publish_view, read_table, write_table

STORED = ("parked_customer", "parked_product", "customer_sales", "product_sales", "customer_summary",
          "product_summary")
MERGED = ("customer_sales", "product_sales")
PARKED = ("parked_customer", "parked_product")
STORED_SCHEMAS = {
    "parked_customer": schemas.PARKED,
    "parked_product": schemas.PARKED,
    "customer_sales": schemas.CUSTOMER_SALES,
    "product_sales": schemas.PRODUCT_SALES,
    "customer_summary": schemas.CUSTOMER_SUMMARY,
    "product_summary": schemas.PRODUCT_SUMMARY,
}
SOURCE_NAMES = {"sales": "sales", "customer": "customers", "product": "products"}
_UNKNOWN = object()


def concurrently(tasks: dict) -> dict:
    """Run independent Spark actions from parallel driver threads; returns name -> result.

    Independent relations of a run (the two parking tables, the two merges,
    the two summaries) are written at the same time, so their jobs share the
    executors instead of queueing behind each other.
    """
    if len(tasks) == 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def run_id_for(run_ts: datetime | str | int) -> str:
    """A sortable run id from the run time, e.g. ``20260716T000000000000Z``."""
    us = run_ts if isinstance(run_ts, int) else micros(run_ts)
    dt = datetime.fromtimestamp(us // 1_000_000, tz=timezone.utc)
    return dt.strftime("%Y%m%dT%H%M%S") + f"{us % 1_000_000:06d}Z"


class Conformed:
    """The four stateless relations of a run, each built on first use."""

    def __init__(self, sources: SourceSet):
        self._sources = sources

    @cached_property
    def sales(self) -> DataFrame:
        return conform_sales(self._sources.sales)

    @cached_property
    def customers(self) -> DataFrame:
        return conform_customers(self._sources.customers)

    @cached_property
    def products(self) -> DataFrame:
        return conform_products(self._sources.products)

    @cached_property
    def status(self) -> DataFrame:
        return lookup_status(self.sales, self.customers, self.products)

    @cached_property
    def flags(self) -> DataFrame:
        """The keys and flags of ``status``, for counts and checks."""
        return lookup_flags(self.sales, self.customers, self.products)


def conform(sources: SourceSet) -> Conformed:
    return Conformed(sources)


def store_relation(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write a stored relation with its fixed columns into a folder of its run, and read it back."""
    write_table(df.select(*STORED_SCHEMAS[name].fieldNames()), path, mode="overwrite")
    return read_table(df.sparkSession, path, STORED_SCHEMAS[name])


@dataclass
class RunResult:
    """What a run built: relation counts, check verdicts and whether it published."""

    run_id: str
    run_ts: int
    relations: DataFrame
    checks: DataFrame
    success: bool
    windows: Windows | None = None
    failed_checks: list = field(default_factory=list)


def _releasing(run):
    """A run that lets go of the tables it kept, also when it fails."""

    @wraps(run)
    def released(self, *args, **kwargs):
        try:
            return run(self, *args, **kwargs)
        finally:
            self._release()

    return released


class SalesPipeline:
    """Builds, checks and publishes the sales relations under one root folder."""

    def __init__(self, spark: SparkSession, root: str, pipeline: str = "retail_sales", suite: list | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.pipeline = pipeline
        self.suite = suite if suite is not None else declared_suite()
        #: The last table written of each relation, and the failures counted by that write.
        self._counted: dict[str, tuple[DataFrame, dict]] = {}
        #: Merged tables kept by the executors while a run reads them again and again.
        self._kept: list[DataFrame] = []

    # -- paths and published state ---------------------------------------

    def attempts(self, what: str, run_id: str = "*") -> list[tuple[str, int]]:
        """The complete folders of one kind as (run, attempt), oldest first; only names are read."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{what}/run_id={run_id}/attempt=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = [marker.getPath().getParent() for marker in found]
        return sorted((f.getParent().getName().split("=", 1)[1], int(f.getName().split("=", 1)[1])) for f in folders)

    def _path(self, what: str, run_id: str, attempt: int | None = None) -> str:
        """A folder of the given attempt, or of the one being made: the first that has no audit row."""
        attempt = attempt or 1 + max((n for _, n in self.attempts("audit", run_id)), default=0)
        return f"{self.root}/{what}/run_id={run_id}/attempt={attempt}"

    def _read_partitioned(self, name: str) -> DataFrame | None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return None
        return self.spark.read.parquet(f"{self.root}/{name}")

    def latest_run(self, before: str | None = None) -> str | None:
        """The newest published run (older than ``before``, if given), or None before the first run."""
        runs = [run for run, _ in self.attempts("control") if before is None or run < before]
        return runs[-1] if runs else None

    def control(self, run_id: str | None = None) -> DataFrame | None:
        """The control table as a run published it, by default the current one."""
        run_id = run_id or self.latest_run()
        if run_id is None:
            return None
        return read_table(self.spark, self._path("control", *self.attempts("control", run_id)[-1]), schemas.CONTROL)

    def read_output(self, relation: str, run_id: str | None = None, attempt: int | None = None) -> DataFrame:
        """A relation after a run (its last attempt, unless one is given), by default after the newest published run.

        Enriched sales are the last whole table with the newest merged row for each sale.
        """
        run_id = run_id or self.latest_run()
        if run_id is None:
            raise RuntimeError("no run has been published yet")
        schema = STORED_SCHEMAS[relation]
        # of each run, what its last attempt wrote; of earlier runs, only what they published
        published = dict(self.attempts("control"))
        whole = {run: n for run, n in self.attempts(f"tables/{relation}") if run == run_id or published.get(run) == n}
        merged = {run: n for run, n in self.attempts(f"batches/{relation}") if run == run_id or published.get(run) == n}
        if attempt:
            whole, merged = ({run: attempt if run == run_id else n for run, n in found.items()} for found in (whole, merged))
        base = max((run for run in whole if run <= run_id), default=None)
        if base is None or relation not in MERGED and base != run_id:
            raise FileNotFoundError(f"run {run_id} has no {relation}")
        table = read_table(self.spark, self._path(f"tables/{relation}", base, whole[base]), schema)
        batches = [read_table(self.spark, self._path(f"batches/{relation}", run, n), schema) for run, n in merged.items() if base < run <= run_id]
        if not batches:
            return table
        newest = batches[0] if len(batches) == 1 else latest_versions(stack_batches(*batches), "sales_id", "loaded_at")
        return upsert(table, newest, "sales_id", check=False)

    def merged_rows(self, relation: str, run_id: str) -> DataFrame:
        """The rows a run merged into an enriched table, with ``change_type`` 'inserted' or 'updated'."""
        run, attempt = self.attempts(f"batches/{relation}", run_id)[-1]
        batch = read_table(self.spark, self._path(f"batches/{relation}", run, attempt), STORED_SCHEMAS[relation])
        before = self.read_output(relation, self.latest_run(before=run_id))
        known = KeySet(before, "sales_id").mark(batch, "sales_id", "_known")
        return known.withColumn("change_type", F.when(F.col("_known"), "updated").otherwise("inserted")).drop("_known")

    def compact(self) -> None:
        """Write the current enriched tables whole, so that readers no longer put batches over an older one."""
        run, attempt = self.attempts("control")[-1]
        tables = {relation: self.read_output(relation, run) for relation in MERGED if (run, attempt) not in self.attempts(f"tables/{relation}")}
        if tables:
            concurrently({relation: (lambda relation=relation: store_relation(
                tables[relation], relation, self._path(f"tables/{relation}", run, attempt))) for relation in tables})

    def audit(self) -> DataFrame | None:
        """One row for each attempt at an incremental run."""
        rows = self._read_partitioned("audit")
        return None if rows is None else rows.drop("run_id", "attempt")

    # -- steps -------------------------------------------------------------

    def _keep(self, df: DataFrame) -> DataFrame:
        """``df``, worked out once for all later steps of the run, until ``_release``."""
        self._kept.append(df.persist())
        return df

    def _release(self) -> None:
        while self._kept:
            self._kept.pop().unpersist()

    def _store(self, relation: str, df: DataFrame, run_id: str) -> DataFrame:
        obs = Observation(f"checks_{relation}_{run_id}")
        observed = observe_checks(df.select(*STORED_SCHEMAS[relation].fieldNames()), relation, self.suite, obs)
        stored = store_relation(observed, relation, self._path(f"tables/{relation}", run_id))
        self._counted[relation] = stored, observed_failures(relation, self.suite, obs)
        return stored

    def save_windows(self, windows: Windows, run_ts: int, run_id: str) -> None:
        frame = windows.frame(self.spark).withColumn("run_ts", ts_literal(run_ts)).withColumn("by_hand", F.lit(windows.by_hand))
        write_table(frame.coalesce(1), f"{self.root}/windows/run_id={run_id}", mode="overwrite")

    def pending_run(self, latest: str | None = None) -> tuple[str, int, Windows] | None:
        """Saved windows of the newest run that didn't finish: it stopped midway or failed its checks.

        A run that published but stopped before its audit row counts too;
        repeating it writes the same tables again.
        """
        saved = self._read_partitioned("windows")
        if saved is None:
            return None
        latest = latest if latest is not None else self.latest_run()
        if latest is not None:
            saved = saved.where(F.col("run_id") >= F.lit(latest))
        finished = self._read_partitioned("finished")
        if finished is not None:
            saved = saved.join(finished.select("run_id"), "run_id", "left_anti")
        rows = (
            saved.select("run_id", "pipeline_name", "source_name", F.unix_micros("watermark_start").alias("s"),
                         F.unix_micros("watermark_end").alias("e"), F.unix_micros("run_ts").alias("t"), "by_hand")
            .collect()
        )
        if not rows:
            return None
        newest = max(r["run_id"] for r in rows)
        rows = [r for r in rows if r["run_id"] == newest]
        windows = Windows(rows[0]["pipeline_name"], {r["source_name"]: (r["s"], r["e"]) for r in rows}, rows[0]["by_hand"])
        return newest, rows[0]["t"], windows

    def capture(self, sources: SourceSet, run_ts, control: DataFrame | None = None,
                pending=_UNKNOWN, windows: Windows | None = None) -> tuple[str, int, Windows]:
        """Capture and save this run's windows, or pick up those of a stopped run; given ``windows`` are just saved.

        ``pending`` is the result of ``pending_run`` when the caller already has it.
        """
        pending = self.pending_run() if pending is _UNKNOWN else pending
        if pending is not None:
            return pending
        if windows is None:
            control = control if control is not None else self.control()
            if control is None:
                raise RuntimeError("no control table: run a full refresh first or pass one")
            conformed = {
                "sales": conform_sales(sources.sales),
                "customer": conform_customers(sources.customers),
                "product": conform_products(sources.products),
            }
            windows = capture_windows(control, self.pipeline, conformed)
        us = run_ts if isinstance(run_ts, int) else micros(run_ts)
        run_id = run_id_for(us)
        self.save_windows(windows, us, run_id)
        return run_id, us, windows

    def refresh_parking(self, conformed: Conformed, run_id: str, run_ts: int, prior_run: str | None) -> dict:
        """Refresh both parking tables against all current sales; returns re-read tables and merged counts.

        The merged (candidate) rows are counted by an observation on the write
        itself, so counting costs no extra pass over the sales.
        """
        builders = {
            "parked_customer": lambda prev: park_missing_customer(conformed.sales, conformed.customers, prev, run_ts,
                                                                  "_merged"),
            "parked_product": lambda prev: park_missing_product(conformed.sales, conformed.products, prev, run_ts,
                                                                "_merged"),
        }
        prevs = {rel: self.read_output(rel, prior_run) if prior_run else None for rel in builders}

        def refresh(rel: str):
            obs = Observation(f"{rel}_{run_id}")
            observed = builders[rel](prevs[rel]).observe(obs, F.count_if(F.col("_merged")).alias("merged"))
            stored = self._store(rel, observed.drop("_merged"), run_id)
            return stored, obs.get.get("merged", 0)

        done = concurrently({rel: (lambda rel=rel: refresh(rel)) for rel in builders})
        return {"tables": {r: v[0] for r, v in done.items()}, "merged": {r: v[1] for r, v in done.items()}}

    def merge_enriched(self, conformed: Conformed, parked: dict, windows: Windows, run_id: str, run_ts: int) -> dict:
        """Recompute and merge only the affected sales into both enriched tables."""
        w = windows
        ch_sales = keys_in_window(conformed.sales, "sales_id", w.start("sales"), w.end("sales"))
        ch_cust = KeySet(keys_in_window(conformed.customers, "customer_id", w.start("customer"), w.end("customer")), "customer_id")
        ch_prod = KeySet(keys_in_window(conformed.products, "product_id", w.start("product"), w.end("product")), "product_id")
        cust_impact = dimension_impact(conformed.sales, ch_cust, "customer_id")
        prod_impact = dimension_impact(conformed.sales, ch_prod, "product_id")
        rec_cust = recovered_keys(parked["parked_customer"], ch_cust, "customer_id")
        rec_prod = recovered_keys(parked["parked_product"], ch_prod, "product_id")
        keys = {
            "customer_sales": affected_keys(ch_sales, cust_impact, rec_cust),
            "product_sales": affected_keys(ch_sales, cust_impact, prod_impact, rec_cust, rec_prod),
        }
        batches = {
            "customer_sales": customer_sales_batch(conformed.sales, conformed.customers, keys["customer_sales"],
                                                   run_ts),
            "product_sales": product_sales_batch(conformed.sales, conformed.customers, conformed.products,
                                                 keys["product_sales"], run_ts),
        }
        def merge(rel: str):
            # Only the batch is written; a NULL or repeated key in it ends the run before anything is published.
            obs = Observation(f"{rel}_{run_id}")
            path = self._path(f"batches/{rel}", run_id)
            write_table(batches[rel].observe(obs, F.count(F.lit(1)).alias("merged")), path, mode="overwrite")
            batch = read_table(self.spark, path, STORED_SCHEMAS[rel])
            keys = KeySet(guard_unique_key(batch.select("sales_id"), "sales_id"), "sales_id")
            before = self.read_output(rel, self.latest_run(before=run_id))
            updated = keys.having(before.select("sales_id"), "sales_id").count()
            merged = upsert(before, batch, "sales_id", check=False, keys=keys)
            return self._keep(merged), {"merged": obs.get.get("merged", 0), "updated": updated}

        done = concurrently({rel: (lambda rel=rel: merge(rel)) for rel in batches})
        return {"tables": {r: v[0] for r, v in done.items()}, "counts": {r: v[1] for r, v in done.items()}}

    def rebuild_summaries(self, enriched: dict, run_id: str, run_ts: int) -> dict:
        return concurrently({
            "customer_summary": lambda: self._store(
                "customer_summary", customer_summary(enriched["customer_sales"], run_ts), run_id),
            "product_summary": lambda: self._store(
                "product_summary", product_summary(enriched["product_sales"], run_ts), run_id),
        })

    def check(self, sources: SourceSet, conformed: Conformed, stored: dict, run_id: str) -> DataFrame:
        """Run the declared suite over sources and every built relation; save and return the verdicts.

        Row-level checks of a table that this run wrote as a whole were counted by its write.
        The lookup flags of all sales are worked out once for all their checks.
        """
        flags = self._keep(conformed.flags) if any(c.relation == "status" for c in self.suite) else conformed.status
        tables = {
            "sales_source": sources.sales,
            "customer_source": sources.customers,
            "product_source": sources.products,
            "region_source": sources.regions,
            "store_source": sources.stores,
            "sales": conformed.sales,
            "customers": conformed.customers,
            "products": conformed.products,
            "status": flags,
            **stored,
        }
        known = {}
        for relation, (written, failures) in self._counted.items():
            if stored.get(relation) is written:
                known.update(failures)
        path = self._path("checks", run_id)
        write_table(run_checks(tables, self.suite, known).coalesce(1), path, mode="overwrite")
        return self.spark.read.parquet(path)

    def publish(self, control: DataFrame, run_id: str) -> None:
        """Write the control table version of a successful run, after all its tables and checks."""
        write_table(control.select(*schemas.CONTROL.fieldNames()).coalesce(1), self._path("control", run_id), mode="overwrite")

    def expose_views(self, conformed: Conformed) -> None:
        """Expose the four stateless relations by name for the session."""
        for name in ("sales", "customers", "products", "status"):
            publish_view(getattr(conformed, name), name)

    def _relation_counts(self, counts: list[tuple[str, DataFrame, object]]) -> DataFrame:
        """Rows and merged rows of each relation, counted now."""
        parts = []
        for rel, df, merged in counts:
            agg = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            merged_col = F.col("row_count") if merged is None else (
                merged if not isinstance(merged, int) else F.lit(merged).cast("long"))
            parts.append(agg.select(F.lit(rel).alias("relation"), "row_count", merged_col.cast("long")
                                    .alias("merged_rows")))
        return stored_once(stack_batches(*parts).coalesce(1), "relation_counts")

    # -- runs --------------------------------------------------------------

    @_releasing
    def full_refresh(self, sources: SourceSet, run_ts, control: DataFrame | None = None, require_checks: bool = False,
                     run_suite: bool = True) -> RunResult:
        """First or forced build: no windows, no prior state, so parking history restarts.

        Writes the six stored relations, exposes the four stateless ones,
        runs the suite, and seeds one control row per source at the source's
        current greatest stamp.  ``require_checks=True`` publishes only when
        every check passed; by default the baseline is published regardless
        and the verdicts are reported.  ``run_suite=False`` skips the suite
        (for a baseline that only seeds a following run).  Without a
        ``control`` table the published one is continued, or an empty one.
        A run time before the published run's is refused.
        """
        us = run_ts if isinstance(run_ts, int) else micros(run_ts)
        run_id = run_id_for(us)
        latest = self.latest_run()
        if latest is not None and run_id < latest:
            raise ValueError(f"run time {run_ts!r} is earlier than the published run {latest}")
        control = control if control is not None else self.control()
        if control is None:
            control = self.spark.createDataFrame([], schemas.CONTROL)
        c = conform(sources)
        self.expose_views(c)
        builds = {
            "parked_customer": lambda: park_missing_customer(c.sales, c.customers, None, us),
            "parked_product": lambda: park_missing_product(c.sales, c.products, None, us),
            "customer_sales": lambda: customer_sales_full(c.sales, c.customers, us),
            "product_sales": lambda: product_sales_full(c.sales, c.customers, c.products, us),
        }
        stored = concurrently({rel: (lambda rel=rel: self._store(rel, builds[rel](), run_id)) for rel in builds})
        stored.update(self.rebuild_summaries(stored, run_id, us))
        if run_suite:
            checks = self.check(sources, c, stored, run_id)
        else:
            checks = self.spark.createDataFrame([], "check_name string, status string, failures bigint")
        failed = [r["check_name"] for r in checks.where("status = 'fail'").select("check_name").collect()]
        success = not failed
        if success or not require_checks:
            seeds = bootstrap_watermarks({"sales": c.sales, "customer": c.customers, "product": c.products},
                                         self.pipeline)
            self.publish(upsert_control(control, seeds), run_id)
        rel = self._relation_counts(
            [("sales", c.sales, None), ("customers", c.customers, None), ("products", c.products, None),
             ("status", c.flags, None)] + [(r, stored[r], None) for r in STORED]
        ).select("relation", "row_count")
        return RunResult(run_id, us, rel, checks, success, None, failed)

    @_releasing
    def incremental(self, sources: SourceSet, run_ts, control: DataFrame | None = None, fresh: bool = False,
                    windows: Windows | None = None, require_checks: bool = True) -> RunResult:
        """One incremental run: capture windows, refresh parking, merge affected sales, rebuild, check, publish.

        ``control`` overrides the published control table as the source of
        window starts.  If the last run stopped midway or failed its checks, its
        saved windows and run time are used again, unless ``fresh`` asks for new ones.
        With ``windows`` given by hand the run loads what changed inside them
        and moves no watermark.  ``require_checks=False`` publishes the tables
        whatever the checks say; watermarks still move only if all pass.
        """
        pending = None if fresh or windows is not None else self.pending_run()
        prior_run = self.latest_run(before=pending[0] if pending else None)
        if prior_run is None:
            raise RuntimeError("no published run: run a full refresh first")
        base_control = control if control is not None else self.control(prior_run)
        if pending is None and run_id_for(run_ts) <= prior_run:
            raise ValueError(f"run time {run_ts!r} is not later than the published run {prior_run}")
        run_id, us, windows = self.capture(sources, run_ts, base_control, pending, windows)
        c = conform(sources)
        self.expose_views(c)
        parking = self.refresh_parking(c, run_id, us, prior_run)
        enriched = self.merge_enriched(c, parking["tables"], windows, run_id, us)
        summaries = self.rebuild_summaries(enriched["tables"], run_id, us)
        stored = {**parking["tables"], **enriched["tables"], **summaries}
        checks = self.check(sources, c, stored, run_id)
        failed = [r["check_name"] for r in checks.where("status = 'fail'").select("check_name").collect()]
        success = not failed
        ec = enriched["counts"]
        inserted = sum(v["merged"] - v["updated"] for v in ec.values())
        updated = sum(v["updated"] for v in ec.values())
        if success or not require_checks:
            self.publish(advance_watermarks(base_control, windows.frame(self.spark), success and not windows.by_hand), run_id)
        self.write_audit(run_id, us, success, inserted, updated, parking["tables"], failed)
        if success or not require_checks:
            self.mark_finished(run_id)
        rel = self._relation_counts(
            [(r, parking["tables"][r], parking["merged"][r]) for r in ("parked_customer", "parked_product")]
            + [(r, enriched["tables"][r], ec[r]["merged"]) for r in ("customer_sales", "product_sales")]
            + [(r, summaries[r], None) for r in ("customer_summary", "product_summary")]
        )
        return RunResult(run_id, us, rel, checks, success, windows, failed)

    def repair(self, sources: SourceSet, control: DataFrame | None = None) -> RunResult | None:
        """Rerun a failed or stopped run over corrected sources, with its windows and run time.

        The control table moves to the ends captured back then, once all checks
        pass.  Without such a run nothing happens and None is returned.
        """
        pending = self.pending_run()
        return None if pending is None else self.incremental(sources, pending[1], control)

    @_releasing
    def resync(self, sources: SourceSet, run_ts, require_checks: bool = True) -> RunResult:
        """Bring the stored tables in line with the sources after sales were deleted there or lost a lookup.

        Afterwards the enriched tables hold what a full refresh would build, but
        rows that were right keep their ``loaded_at``, and the parking tables
        lose only the rows of deleted sales, so their history stays.  Both
        summaries are rebuilt and the suite runs.  Windows play no part and no
        watermark moves.  ``changes`` tells what was done.  A resync that
        stopped midway is repeated with the same run time.
        """
        us = run_ts if isinstance(run_ts, int) else micros(run_ts)
        run_id = run_id_for(us)
        prior = self.latest_run(before=run_id)
        if prior is None:
            raise RuntimeError("no published run before this time: run a full refresh first")
        if self.latest_run() > run_id or self.attempts("audit", run_id):
            raise ValueError(f"run time {run_ts!r} is not later than the last run's")
        c = conform(sources)
        self.expose_views(c)
        rebuilt = {
            "customer_sales": lambda sales: customer_sales_full(sales, c.customers, us),
            "product_sales": lambda sales: product_sales_full(sales, c.customers, c.products, us),
        }

        def correct(rel: str) -> DataFrame:
            current = self.read_output(rel, prior)
            if rel in rebuilt:
                found = row_changes(current, c.sales, rebuilt[rel], "sales_id", ignore=("loaded_at",))
            else:
                gone = KeySet(c.sales, "sales_id").lacking(current, "sales_id")
                found = gone.select("sales_id", F.lit("removed").alias("change_type"))
            path = self._path(f"changes/{rel}", run_id)
            write_table(found, path, mode="overwrite")
            stored = read_table(self.spark, path, found.schema)
            if rel not in rebuilt:
                return self._store(rel, KeySet(stored, "sales_id").lacking(current, "sales_id"), run_id)
            return self._store(rel, apply_changes(current, stored, "sales_id"), run_id)

        tables = concurrently({rel: (lambda rel=rel: correct(rel)) for rel in (*PARKED, *MERGED)})
        tables |= self.rebuild_summaries(tables, run_id, us)
        checks = self.check(sources, c, tables, run_id)
        failed = [r["check_name"] for r in checks.where("status = 'fail'").select("check_name").collect()]
        counts = {(r["relation"], r["change_type"]): r["count"] for r in self.changes(run_id).groupBy("relation", "change_type").count().collect()}
        if not failed or not require_checks:
            self.publish(self.control(prior), run_id)
        added, changed = (sum(counts.get((rel, kind), 0) for rel in MERGED) for kind in ("added", "changed"))
        self.write_audit(run_id, us, not failed, added, changed, {rel: tables[rel] for rel in PARKED}, failed)
        rel = self._relation_counts([(r, tables[r], sum(n for (of, _), n in counts.items() if of == r) if r in (*PARKED, *MERGED) else None) for r in STORED])
        return RunResult(run_id, us, rel, checks, not failed, None, failed)

    def changes(self, run_id: str) -> DataFrame:
        """Each row that a resync added, changed or removed, with its amount as stored afterwards."""
        parts = []
        for rel in (*PARKED, *MERGED):
            rows = read_table(self.spark, self._path(f"changes/{rel}", *self.attempts(f"changes/{rel}", run_id)[-1]))
            amount = F.col("sales_amount") if rel in MERGED else F.lit(None).cast(schemas.LINE_AMOUNT)
            parts.append(rows.select(F.lit(rel).alias("relation"), "sales_id", "change_type", amount.alias("sales_amount")))
        return stack_batches(*parts)

    def mark_finished(self, run_id: str) -> None:
        """Record that a run published and was audited, so it is never resumed."""
        marker = self.spark.range(1).select(F.lit(run_id).alias("finished_run"))
        write_table(marker, f"{self.root}/finished/run_id={run_id}", mode="overwrite")

    def write_audit(self, run_id: str, run_ts: int, success: bool, inserted: int, updated: int,
                    parked: dict, failed: list) -> None:
        """Write the attempt's audit row, which ends the attempt: times, status, inserted, updated and rejected rows, error text."""
        open_keys = None
        for df in parked.values():
            k = df.where(~F.col("is_resolved")).select("sales_id")
            open_keys = k if open_keys is None else open_keys.unionByName(k)
        ended = micros(datetime.now(timezone.utc))
        error = None if success else "failed checks: " + ", ".join(failed)
        row = open_keys.agg(F.count_distinct("sales_id").cast("int").alias("records_rejected")).select(
            F.lit(self.pipeline).alias("etl_name"),
            ts_literal(run_ts).alias("current_run_start_time"),
            ts_literal(ended).alias("current_run_end_time"),
            F.lit("SUCCEEDED" if success else "FAILED").alias("run_status"),
            F.lit(inserted).cast("int").alias("records_inserted"),
            F.lit(updated).cast("int").alias("records_updated"),
            "records_rejected",
            F.lit(error).cast("string").alias("error_message"),
        )
        write_table(row.coalesce(1), self._path("audit", run_id), mode="overwrite")
