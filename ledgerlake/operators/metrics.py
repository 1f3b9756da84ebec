"""Orchestrator metrics: statsd samples mapped to named series and rolled up.

Mapping rules are ordered: globs are tried in rule order, then regexes; the
first rule whose metric type matches the sample's kind and whose pattern
matches the whole name wins.  A glob ``*`` matches one or more characters
other than ``.``.  Label values refer to captures as ``$1``..``$n``.  A name
that no rule maps passes through with every character outside
``[A-Za-z0-9_]`` turned into ``_`` and no labels.  Timers are reported in
seconds.

The rule table is configuration (tens of rows): it is read once on the
driver, size-checked, and compiled into one chain of JVM column expressions,
so mapping a sample costs no shuffle and no Python.  The chain is long, and many
samples share a name: where samples are held anyway, ``map_by_name`` runs it once
per name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.asof import latest_before
from ledgerlake.operators.quantiles import exact_quantiles

# statsd type letters and the rule kinds they map to.
KINDS = {"c": "counter", "g": "gauge", "ms": "observer", "h": "observer"}
#: Gauges that tell how busy the scheduler is.
RUN_GAUGES = {"orch_executor_open_slots": "open_slots", "orch_executor_queued_tasks": "queued_tasks",
              "orch_executor_running_tasks": "running_tasks", "orch_import_errors": "import_errors"}
QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


@dataclass(frozen=True)
class Rule:
    rule_no: int
    pattern: str
    kind: str
    name: str
    labels: tuple[tuple[str, str], ...]


def glob_pattern(glob: str) -> str:
    """An anchored Java regex for a glob where ``*`` is one or more non-dot characters."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("([^.]+)")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + r"\z"


def load_rules(rules: DataFrame) -> list[Rule]:
    """Compile the rule table: globs in rule order, then regexes in rule order."""
    rows = rules.select("rule_no", "match", "match_type", "match_metric_type", "name",
                        "labels").collect()
    compiled = []
    for r in rows:
        if r["match_type"] == "glob":
            pattern, order = glob_pattern(r["match"]), 0
        elif r["match_type"] == "regex":
            pattern, order = "^(?:" + r["match"] + r")\z", 1
        else:
            continue
        labels = tuple(sorted((r["labels"] or {}).items()))
        compiled.append((order, r["rule_no"],
                         Rule(r["rule_no"], pattern, r["match_metric_type"], r["name"], labels)))
    return [rule for _, _, rule in sorted(compiled, key=lambda t: (t[0], t[1]))]


def kind_of(metric_type: Column) -> Column:
    out = None
    for letter, kind in KINDS.items():
        cond = metric_type == F.lit(letter)
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out


def passthrough_series(name: Column) -> Column:
    return F.regexp_replace(name, "[^A-Za-z0-9_]", "_")


def _labels(rule: Rule, name: Column) -> Column:
    if not rule.labels:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for key, template in rule.labels:
        pairs += [F.lit(key), F.regexp_replace(name, rule.pattern, template)]
    return F.create_map(*pairs)


def map_series(samples: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``kind``, ``series``, ``labels`` and ``matched`` to samples with ``name, metric_type``."""
    name, kind = F.col("name"), F.col("_kind")
    out = samples.withColumn("_kind", kind_of(F.col("metric_type")))
    unmatched = F.struct(passthrough_series(name).alias("series"),
                         F.create_map().cast("map<string,string>").alias("labels"),
                         F.lit(False).alias("matched"))
    chain = None
    for rule in rules:
        cond = (kind == F.lit(rule.kind)) & name.rlike(rule.pattern)
        value = F.struct(F.lit(rule.name).alias("series"), _labels(rule, name).alias("labels"),
                         F.lit(True).alias("matched"))
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    mapped = unmatched if chain is None else chain.otherwise(unmatched)
    return (out.withColumn("_m", mapped)
            .withColumn("series", F.col("_m.series")).withColumn("labels", F.col("_m.labels"))
            .withColumn("matched", F.col("_m.matched")).withColumnRenamed("_kind", "kind")
            .drop("_m"))


def map_by_name(samples: DataFrame, rules: list[Rule], folder: str) -> DataFrame:
    """What :func:`map_series` gives, with the rules tried once for each name and type instead of for each sample.

    Samples are read more than once, so they should be held or stored.  The series of all names go
    to ``folder`` first: Spark then knows their size when it chooses how to join them.
    """
    names = map_series(samples.select("name", "metric_type").distinct(), rules)
    names.write.mode("overwrite").parquet(folder)
    stored = samples.sparkSession.read.schema(names.schema).parquet(folder)
    named = stored.withColumnsRenamed({"name": "_name", "metric_type": "_type"})
    same = F.col("name").eqNullSafe(F.col("_name")) & F.col("metric_type").eqNullSafe(F.col("_type"))
    return samples.join(named, same).drop("_name", "_type")


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Each sample once (relay resends repeat a whole row with its ``sample_id``)."""
    return samples.dropDuplicates(["sample_id"])


def label_key(labels: str = "labels") -> Column:
    """Sorted label entries: an orderable stand-in for the label map in grouping keys."""
    return F.array_sort(F.map_entries(F.col(labels)))


def _rollup(mapped: DataFrame, keys: list[str]) -> DataFrame:
    """Counts, sums, latest gauge value and exact timer quantiles per group of ``keys``."""
    rows = (mapped.where(F.col("kind").isNotNull() & ~F.isnan("value"))
            .withColumn("_labels", label_key())
            .withColumn("_seconds", F.col("value") / 1000.0))
    group = [*keys, "series", "_labels", "kind"]
    is_counter = F.col("kind") == "counter"
    is_observer = F.col("kind") == "observer"
    aggs = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("value").alias("_sum"), F.sum("_seconds").alias("_sum_s"),
        F.max_by("value", F.struct("sent_at", "sample_id")).alias("_last"))
    aggs = aggs.select(
        *group, "samples",
        F.when(is_counter, F.col("_sum")).when(is_observer, F.col("_sum_s")).alias("value_sum"),
        F.when(F.col("kind") == "gauge", F.col("_last")).alias("last_value"))
    timers = rows.where(is_observer)
    qs = exact_quantiles(timers, group, "_seconds", "sample_id", QUANTILES)
    out = aggs.join(qs, group, "left")
    return out.select(*keys, "series", F.map_from_entries("_labels").alias("labels"), "kind",
                      "samples", "value_sum", "last_value", *QUANTILES)


def rollup(mapped: DataFrame) -> DataFrame:
    """One row per series, label set and kind over all samples."""
    return _rollup(mapped, [])


def hourly_rollup(mapped: DataFrame) -> DataFrame:
    """One row per hour of ``sent_at``, series, label set and kind."""
    ts = F.col("sent_at")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
    return _rollup(mapped.withColumn("hour", hour), ["hour"])


def unmapped_names(mapped: DataFrame) -> DataFrame:
    """Names no rule maps, with their passthrough series, count and first and last send."""
    return (mapped.where(~F.col("matched")).groupBy("name", "metric_type").agg(
        F.first("series").alias("series"), F.count(F.lit(1)).alias("samples"),
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")))


def timer_quantiles(mapped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate timer quantiles (seconds) per series and labels, rank error at most n/accuracy.

    Each estimate is a sample value; the sketch keeps memory per group
    bounded, and groups under ``accuracy / 2`` samples are answered exactly.
    """
    rows = (mapped.where((F.col("kind") == "observer") & ~F.isnan("value"))
            .withColumn("_labels", label_key()).withColumn("_seconds", F.col("value") / 1000.0))
    q = F.percentile_approx("_seconds", list(QUANTILES.values()), accuracy)
    out = rows.groupBy("series", "_labels").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("series", F.map_from_entries("_labels").alias("labels"), "n",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILES)])


def timer_sketches(mapped: DataFrame, size: int = 800) -> DataFrame:
    """One quantile sketch of the seconds of every timer series and hour; sketches of any hours can be merged."""
    rows = mapped.where((F.col("kind") == "observer") & ~F.isnan("value"))
    return (rows.groupBy(F.date_trunc("hour", "sent_at").cast("timestamp_ntz").alias("hour"), "series", label_key().alias("label_list"))
            .agg(F.kll_sketch_agg_double(F.col("value") / 1000.0, F.lit(size)).alias("sketch")))


def merged_quantiles(sketches: DataFrame, period: Column) -> DataFrame:
    """Timer quantiles for each ``period`` of hours, from stored sketches alone.

    With sketches of size 800 an estimate is a value whose rank is within 0.5 % of the one asked for.
    """
    merged = sketches.groupBy(period.alias("period"), "series", "label_list").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(
        "period", "series", F.map_from_entries("label_list").alias("labels"), F.kll_sketch_get_n_double("sketch").alias("samples"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def run_conditions(runs: DataFrame, mapped: DataFrame) -> DataFrame:
    """The scheduler's gauges in production at the moment each run started, whatever their age."""
    gauges = mapped.where(F.col("matched") & F.col("series").isin(*RUN_GAUGES) & (F.col("kind") == "gauge")
                          & (F.col("labels")["env"] == "orch") & ~F.isnan("value"))
    states = gauges.select("series", F.col("sent_at").alias("at"), "sample_id", F.col("value").alias("state"))
    runs = runs.dropDuplicates(["run_id"]).select("run_id", "source", "logical_ts", "started_at", "state")
    moments = runs.select("run_id", F.col("started_at").alias("at"), F.explode(F.array(*map(F.lit, RUN_GAUGES))).alias("series"))
    found = latest_before(moments, states, ["series"], F.to_date("at"), ["sample_id"])
    values = found.groupBy("run_id").agg(*[
        F.max(F.when(F.col("series") == series, F.col("state"))).alias(name) for series, name in RUN_GAUGES.items()])
    return runs.join(values, "run_id")


def task_health(mapped: DataFrame) -> DataFrame:
    """Per day and task: starts, successes, failures, retries, and median and longest run in seconds.

    A task is known by its labels env, dag_id and task_id; a missing label is a value of its own.
    """
    task = F.struct(F.to_date("sent_at").alias("day"), *[F.col("labels")[name].alias(name) for name in ("env", "dag_id", "task_id")])
    used = (((F.col("kind") == "counter") & F.col("series").isin("orch_task_start", "orch_task_finish"))
            | ((F.col("kind") == "observer") & (F.col("series") == "orch_task_duration")))
    rows = mapped.where(F.col("matched") & used).select(
        task.alias("task"), "series", F.col("labels")["state"].alias("state"), "sample_id",
        F.when(~F.isnan("value"), F.col("value")).alias("value"))

    def total(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("value"))), F.lit(0.0))

    seconds = F.when(F.col("series") == "orch_task_duration", F.col("value") / 1000.0)
    finished = "series = 'orch_task_finish' AND state = "
    sums = rows.groupBy("task").agg(
        total("series = 'orch_task_start'").alias("started"), total(finished + "'success'").alias("succeeded"),
        total(finished + "'failed'").alias("failed"), total(finished + "'up_for_retry'").alias("retried"),
        F.max(seconds).alias("max_seconds"))
    durations = rows.select("task", "sample_id", seconds.alias("seconds")).where("seconds IS NOT NULL")
    medians = exact_quantiles(durations, ["task"], "seconds", "sample_id", {"median_seconds": 0.5})
    ended = F.col("succeeded") + F.col("failed")
    return sums.join(medians, "task", "left").select(
        "task.*", "started", "succeeded", "failed", "retried",
        F.when(ended != 0, F.col("failed") / ended).alias("failure_share"), "median_seconds", "max_seconds")
