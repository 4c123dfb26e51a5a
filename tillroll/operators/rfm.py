"""RFM segmentation: recency, frequency and monetary value per customer.

Plan shape: non-return lines are filtered at the scan, restricted to known
dates with a semi join against the (calendar-sized) date dimension, and
aggregated per customer before they meet the customer dimension, so only one
row per customer is shuffled into that join. The recency anchor and the
quantile edges are scalar subqueries: each is computed once and inlined, with
no cross join and no window over all customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

QUINTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)

# Segment rules, tried in order; the first match wins. "At Risk" is tested
# before "Loyal Customers" so that high-value customers whose recency has
# dropped to 2 are flagged as at risk rather than loyal.
DEFAULT_SEGMENT_RULES: tuple[tuple[str, str], ...] = (
    ("Champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("At Risk", "r_score <= 2 AND f_score >= 4 AND m_score >= 4"),
    ("Loyal Customers", "r_score BETWEEN 2 AND 4 AND f_score >= 3 AND m_score >= 3"),
    ("Can't Lose Them", "r_score = 1 AND f_score <= 3 AND m_score >= 4"),
    ("New Customers", "r_score >= 4 AND f_score <= 2"),
    ("Lost", "r_score <= 2 AND f_score <= 2 AND m_score <= 2"),
)
DEFAULT_SEGMENT = "Need Attention / Potential Loyalist"


def scored_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Non-return lines of known customers on dates present in ``dates``."""
    return (fact.filter(~F.col("is_return") & F.col("customer_key").isNotNull())
                .join(dates.select("date_key"), "date_key", "left_semi"))


def rfm_metrics(fact: DataFrame, customers: DataFrame, dates: DataFrame,
                as_of: dt.date | str | None = None) -> DataFrame:
    """Per customer: last purchase, recency in days, distinct invoices, value.

    Recency counts back from ``as_of``, by default the latest purchase date
    among the scored customers (so the most recent customer has recency 0).
    """
    per_customer = (
        scored_sales(fact, dates)
        .groupBy("customer_key")
        .agg(F.max("date_key").alias("last_purchase"),
             F.count_distinct("invoice").alias("frequency"),
             F.sum(F.col("quantity") * F.col("unit_price")).alias("monetary"))
        .join(customers.select("customer_key"), "customer_key", "left_semi")
    )
    if as_of is None:
        anchor = per_customer.select(F.max("last_purchase")).scalar()
    else:
        anchor = F.lit(as_of).cast("date")
    return per_customer.select(
        "customer_key", "last_purchase",
        F.datediff(anchor, F.col("last_purchase")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(18,2)").alias("monetary"),
    )


def _approx_edges(df: DataFrame, col: str, probs, accuracy: int) -> Column:
    """Approximate quantile edges that are tied exactly where the exact ones are.

    A score depends on how many edges are distinct, and an approximate edge may
    fall on or beside a value that many rows share. So the rows below and up to
    each approximate quantile are counted. A value shared by all ranks between
    two edges is also the quantile halfway between them, which is why those
    are looked up too. From the counts an edge on or next to one of these values
    is known exactly; any other moves to the next value on the true edge's side.
    """
    v = F.col("v")
    halfway = [(low + high) / 2 for low, high in zip(probs, probs[1:])]
    values = df.select(F.col(col).cast("double").alias("v")).where("v IS NOT NULL")
    marks = values.select(F.percentile_approx(v, [float(p) for p in (*probs, *halfway)], accuracy)).scalar()

    def seen(place: int) -> Column:
        mark = F.get("marks", F.lit(place))
        return F.struct(F.max(mark).alias("mark"), F.count_if(v < mark).alias("less"), F.count_if(v <= mark).alias("upto"),
                        F.max(F.when(v < mark, v)).alias("below"), F.min(F.when(v > mark, v)).alias("above"))

    counted = values.withColumn("marks", marks).agg(
        F.count("v").alias("n"), *[seen(i).alias(f"m{i}") for i in range(len(probs) + len(halfway))])

    def edge(place: int) -> Column:
        at = F.lit(float(probs[place])) * (F.col("n") - 1)
        low, high, part = F.floor(at), F.ceil(at), at - F.floor(at)
        known = []
        for i in range(len(probs) + len(halfway)):
            mark, less, upto, below, above = (F.col(f"m{i}.{name}") for name in ("mark", "less", "upto", "below", "above"))
            known.append(F.when((less <= low) & (high < upto), mark)
                         .when((less <= low) & (low < upto), mark + (above - mark) * part)
                         .when((less <= high) & (high < upto), below + (mark - below) * part))
        own = F.col(f"m{place}")
        return F.coalesce(*known, F.when(low >= own["upto"], own["above"]).otherwise(own["below"]))

    return counted.select(F.array_distinct(F.array_sort(F.array(*[edge(i) for i in range(len(probs))])))).scalar()


def exact_quantile_table(df: DataFrame, col: str, probs=QUINTILES,
                         partitions: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``col``, found by rank selection.

    The values are range-partitioned and sorted, each row's position within
    its partition is recorded (``monotonically_increasing_id`` counts rows per
    partition in sort order), and the sorted values are checkpointed to the
    session's checkpoint folder so positions stay fixed if a task is rerun.
    Per-partition counts give each partition's rank offset (one row per
    partition), and the rows at the ranks around p * (n - 1) are picked with a
    join against a table of at most 2 * len(probs) ranks. No task ever holds
    more than its own partition. Returns one row per probability:
    (k, p, edge), edge = lo + (hi - lo) * frac as in the usual linear rule.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    ordered = (values.repartitionByRange(n_parts, "v").sortWithinPartitions("v")
               .select("v", F.spark_partition_id().alias("pid"),
                       F.monotonically_increasing_id().alias("mid")))
    ranked = ordered.select(
        "v", "pid", (F.col("mid") - F.shiftleft(F.col("pid").cast("long"), 33)).alias("pos")
    ).checkpoint()
    per_part = ranked.groupBy("pid").agg(F.count(F.lit(1)).alias("c"))
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("pid", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("off"),
                              F.sum("c").over(Window.partitionBy()).alias("n"))
    n = offsets.agg(F.max("n").alias("n"))
    wanted = n.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(float(p)).alias("p")) for k, p in enumerate(probs)
    ])).alias("t"), "n").select("t.k", "t.p", (F.col("t.p") * (F.col("n") - 1)).alias("at"))
    wanted = wanted.select("k", "p", F.floor("at").alias("lo"), F.ceil("at").alias("hi"),
                           (F.col("at") - F.floor("at")).alias("frac"))
    targets = wanted.select("k", F.explode(F.array("lo", "hi")).alias("rank")).distinct()
    at_rank = (ranked.join(F.broadcast(offsets.select("pid", "off")), "pid")
               .select("v", (F.col("off") + F.col("pos")).alias("rank"))
               .join(F.broadcast(targets), "rank"))
    picked = at_rank.join(wanted, "k")
    per_k = picked.groupBy("k", "p", "frac").agg(
        F.max(F.when(F.col("rank") == F.col("lo"), F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("rank") == F.col("hi"), F.col("v"))).alias("v_hi"))
    return per_k.select("k", "p", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
                        .alias("edge"))


def _exact_edges(df: DataFrame, col: str, probs=QUINTILES) -> Column:
    table = exact_quantile_table(df, col, probs)
    return table.agg(F.array_distinct(F.transform(
        F.array_sort(F.collect_list(F.struct("k", "edge"))), lambda s: s["edge"]))).scalar()


def quantile_edges(df: DataFrame, col: str, probs=QUINTILES, accuracy: int | None = None,
                   few_distinct: bool = False) -> Column:
    """Distinct quantile edges of ``col`` as a scalar-subquery array column.

    Exact by default. For a column with few distinct values (``few_distinct``:
    days of recency, invoice counts) Spark's ``percentile`` is used: its final
    merge holds one entry per distinct value. Otherwise the edges come from the
    distributed rank selection of ``exact_quantile_table``. With ``accuracy``
    they come from ``percentile_approx`` (rank error about 1/accuracy), whose
    fixed-size sketches merge in bounded memory.
    """
    if accuracy is not None:
        return _approx_edges(df, col, probs, accuracy)
    if few_distinct:
        p = F.array(*[F.lit(float(x)) for x in probs])
        return df.select(F.array_distinct(F.array_sort(
            F.percentile(F.col(col).cast("double"), p)))).scalar()
    return _exact_edges(df, col, probs)


def quantile_score(value: Column, edges: Column, reverse: bool = False,
                   max_edges: int = len(QUINTILES)) -> Column:
    """Score 1-5 from quantile bins whose tied edges were dropped.

    With distinct edges e0 < ... < ek, the bin b is the number of edges after
    e0 lying strictly below the value (bins closed on the right, the first one
    including the minimum), so bins run 0..B with B = k - 1 the highest bin.
    The bin is rescaled to 1-5 as round(b * 4 / B + 1), with b replaced by
    B - b when ``reverse``. A column whose values all fall in one bin (B = 0,
    a constant column for instance) scores 3.
    ``edges`` holds at most ``max_edges`` values, so the count is a fixed sum
    of comparisons (``get`` is NULL past the end of the array).
    """
    v = value.cast("double")
    top = F.size(edges) - 2
    below = sum(F.coalesce((F.get(edges, i) < v).cast("int"), F.lit(0))
                for i in range(1, max_edges))
    b = (top - below) if reverse else below
    scaled = F.rint(b.cast("double") * F.lit(4.0) / top.cast("double") + F.lit(1.0))
    return F.when(top <= 0, F.lit(3)).otherwise(scaled.cast("int"))


def rfm_scores(metrics: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Add r_score (reversed recency), f_score, m_score and rfm_score.

    The three edge arrays are scalar subqueries projected once as a column
    that the scores then read.
    """
    # The edges and the scores read the per-customer table, which is stored once
    # instead of being computed from the fact for each of them. Recency and
    # frequency have few distinct values, so their edges are always exact.
    checkpoint_dir(metrics.sparkSession)
    metrics = metrics.checkpoint()
    edges = F.struct(quantile_edges(metrics, "recency", few_distinct=True).alias("r"),
                     quantile_edges(metrics, "frequency", few_distinct=True).alias("f"),
                     quantile_edges(metrics, "monetary", accuracy=accuracy).alias("m"))
    with_edges = metrics.withColumn("_edges", edges)
    scored = with_edges.select(
        *metrics.columns,
        quantile_score(F.col("recency"), F.col("_edges.r"), reverse=True).alias("r_score"),
        quantile_score(F.col("frequency"), F.col("_edges.f")).alias("f_score"),
        quantile_score(F.col("monetary"), F.col("_edges.m")).alias("m_score"),
    )
    return scored.withColumn(
        "rfm_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")))


def segment_expr(rules=DEFAULT_SEGMENT_RULES, default: str = DEFAULT_SEGMENT) -> Column:
    """First matching rule's label; rules are SQL conditions over the scores."""
    expr = None
    for label, condition in rules:
        cond = F.expr(condition)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def rfm_segments(scores: DataFrame, rules=DEFAULT_SEGMENT_RULES,
                 default: str = DEFAULT_SEGMENT) -> DataFrame:
    """Rows of the RFM mart: metrics, scores and segment label."""
    return scores.select(
        "customer_key", F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("int").alias("frequency"), "monetary",
        "r_score", "f_score", "m_score", "rfm_score",
        segment_expr(rules, default).alias("segment"))


def rfm_segment_counts(segments: DataFrame) -> DataFrame:
    return (segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "segment"))


def rfm_top_customers(segments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers of highest monetary value (ties: smaller key)."""
    return segments.orderBy(F.desc("monetary"), "customer_key").limit(n)


def rfm_lapsed_customers(segments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers whose last purchase lies furthest back."""
    return segments.orderBy(F.desc("recency"), "customer_key").limit(n)


def rfm_summary(metrics: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Min, max and mean (2 dp, halves to even) of each metric, one row each."""
    from tillroll.functions import round_half_even

    aggs = []
    for name in ("recency", "frequency", "monetary"):
        v = F.col(name).cast("double")
        aggs.append(F.struct(
            F.lit(name).alias("metric"),
            round_half_even(F.min(v), 2).alias("min_value"),
            round_half_even(F.max(v), 2).alias("max_value"),
            round_half_even(F.avg(F.col(name)).cast("double"), 2).alias("mean_value"),
        ))
    anchor_col = anchor if anchor is not None else F.max("last_purchase")
    one = metrics.agg(F.array(*aggs).alias("stats"),
                      F.count(F.lit(1)).alias("customers"),
                      anchor_col.alias("anchor_date"))
    return one.select(F.inline("stats"), "customers", "anchor_date")
