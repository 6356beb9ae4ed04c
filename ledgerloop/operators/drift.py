"""Drift profiles and population stability between batches.

Every operator works on the feature frame of ``features.feature_frame`` keyed by ``batch_id``.
The plan, whatever the number of batches:

1. Bin edges come from a reference batch's non-null min and max (one aggregation over the
   reference rows; a pushed-down filter when there is one reference).
2. Every row is joined to the edges of its reference (inlined literals for one reference; a
   broadcast or shuffle join on ``batch_id`` for a table of pairs), gets its bin per feature with
   plain comparisons against the stored edges, and is aggregated once per (batch, reference):
   row count, positive rate, and per feature the mean, the count in each bin and the count out of
   range. The map side combines before the shuffle, so a batch holding a third of all rows costs
   no more than any other.
3. Shares and PSI are computed on the small per-pair rows with array functions, in bin order,
   so equal inputs give bit-identical shares and a PSI of exactly 0.

Expressions are written as Spark SQL text: one parse on the JVM instead of thousands of
round trips to build column trees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloop.schema import NUMERIC_FEATURES

DEFAULT_BINS = 10
SHARE_FLOOR = 1e-6
PSI_THRESHOLD = 0.2
POSITIVE_RATE_THRESHOLD = 0.05
# Largest pairs table joined to the rows by broadcast: each pair carries 11 edge arrays of at most
# 11 doubles (about 1 KB), so this bounds the broadcast near 20 MB; larger tables shuffle-join.
BROADCAST_PAIRS_LIMIT = 20_000

FEATURES = NUMERIC_FEATURES


def _q(name: str) -> str:
    return f"`{name}`"


def edges_sql(mn: str, mx: str, bins: int) -> str:
    """Equal-width edges from min to max (the last exactly max); one padded bin for a constant.

    Constant means abs(min - max) <= 1e-8 + 1e-5 * abs(max); its bin is [min - d, max + d] with
    d = 1 when abs(min) <= 1e-8, else 0.1 * abs(min).
    """
    pad = f"CASE WHEN abs({mn}) <= 1e-8 THEN 1.0D ELSE 0.1D * abs({mn}) END"
    return (
        f"CASE WHEN {mn} IS NULL OR {mx} IS NULL THEN CAST(NULL AS ARRAY<DOUBLE>) "
        f"WHEN abs({mn} - {mx}) <= 1e-8 + 1e-5 * abs({mx}) THEN array({mn} - {pad}, {mx} + {pad}) "
        f"ELSE transform(sequence(0, {bins}), i -> CASE WHEN i = {bins} THEN {mx} "
        f"ELSE CAST(i AS DOUBLE) * (({mx} - {mn}) / {float(bins)}D) + {mn} END) END"
    )


PARAMS = ["lo", "hi", "w", "mn", "nb"]


def edge_params_sql(mn: str, mx: str, bins: int) -> dict[str, str]:
    """Scalars that define the edges of ``edges_sql``: first and last edge, width, min, bin count.

    Every edge can be recomputed from them with the same double operations, so rows carry five
    scalars per feature instead of an array.
    """
    const = f"abs({mn} - {mx}) <= 1e-8 + 1e-5 * abs({mx})"
    pad = f"CASE WHEN abs({mn}) <= 1e-8 THEN 1.0D ELSE 0.1D * abs({mn}) END"
    missing = f"{mn} IS NULL OR {mx} IS NULL"
    return {
        "lo": f"CASE WHEN {missing} THEN NULL WHEN {const} THEN {mn} - {pad} "
              f"ELSE CAST(0 AS DOUBLE) * (({mx} - {mn}) / {float(bins)}D) + {mn} END",
        "hi": f"CASE WHEN {missing} THEN NULL WHEN {const} THEN {mx} + {pad} ELSE {mx} END",
        "w": f"CASE WHEN {missing} OR {const} THEN NULL ELSE ({mx} - {mn}) / {float(bins)}D END",
        "mn": f"CASE WHEN {missing} THEN NULL ELSE {mn} END",
        "nb": f"CASE WHEN {missing} THEN CAST(NULL AS INT) WHEN {const} THEN 1 ELSE {int(bins)} END",
    }


def _p(kind: str, feature: str) -> str:
    return _q(f"{kind}__{feature}")


def edge_at_sql(i: str, c: str) -> str:
    """Edge ``i`` of feature ``c`` from its parameters: the first, the last, or i * width + min."""
    return (f"CASE WHEN {i} = 0 THEN {_p('lo', c)} WHEN {i} = {_p('nb', c)} THEN {_p('hi', c)} "
            f"ELSE CAST({i} AS DOUBLE) * {_p('w', c)} + {_p('mn', c)} END")


def bin_guess_sql(v: str, c: str) -> str:
    """The equal-width guess of v's bin, clamped to the bins; off by at most one near an edge."""
    lo, hi, nb = _p("lo", c), _p("hi", c), _p("nb", c)
    return f"CAST(least(greatest(({v} - {lo}) / (({hi} - {lo}) / {nb}), 0.0D), {nb} - 1.0D) AS INT)"


def bin_index_sql(v: str, c: str, guess: str) -> str:
    """0-based bin of v for feature ``c``: bins are [lo, hi) except the last, [lo, hi]; -1 out of range.

    ``guess`` (a column holding ``bin_guess_sql``) is corrected against the edges themselves, so the
    result equals comparing v with every edge, in a small expression that compiles with the stage.
    """
    lo, hi, nb = _p("lo", c), _p("hi", c), _p("nb", c)
    return (
        f"CASE WHEN {v} IS NULL OR {nb} IS NULL THEN CAST(NULL AS INT) "
        f"WHEN {v} < {lo} OR {v} > {hi} THEN -1 "
        f"ELSE {guess} - IF({v} < {edge_at_sql(guess, c)}, 1, 0) "
        f"+ IF({guess} < {nb} - 1 AND {v} >= {edge_at_sql(guess + ' + 1', c)}, 1, 0) END"
    )


def batch_minmax(features: DataFrame, key: str = "batch_id") -> DataFrame:
    """Per batch: non-null min and max of every feature (one wide aggregation)."""
    return features.groupBy(key).agg(*[
        F.expr(f"{fn}({_q(c)})").alias(f"{fn}__{c}") for c in FEATURES for fn in ("min", "max")
    ])


def wide_edges(features: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """One row per batch with ``edges__<feature>`` and the edge parameters from its own min and max."""
    cols = []
    for c in FEATURES:
        mn, mx = _q("min__" + c), _q("max__" + c)
        cols.append(f"{edges_sql(mn, mx, bins)} AS {_q('edges__' + c)}")
        cols += [f"{e} AS {_p(k, c)}" for k, e in edge_params_sql(mn, mx, bins).items()]
    return batch_minmax(features).selectExpr("batch_id", *cols)


def param_columns() -> list[str]:
    return [f"{k}__{c}" for c in FEATURES for k in PARAMS]


def bin_edges(features: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Per (batch, feature): min_value, max_value and edges from that batch's own values."""
    parts = ", ".join(f"'{c}', {_q('min__' + c)}, {_q('max__' + c)}" for c in FEATURES)
    long = batch_minmax(features).selectExpr(
        "batch_id", f"stack({len(FEATURES)}, {parts}) AS (feature, min_value, max_value)"
    )
    return long.selectExpr("batch_id", "feature", "min_value", "max_value",
                           f"{edges_sql('min_value', 'max_value', bins)} AS edges")


def edges_literals(row) -> dict[str, Column]:
    """Literal edge arrays and edge parameters from one collected wide-edges row (a fixed, small size)."""
    out = {}
    for c in FEATURES:
        e = row[f"edges__{c}"] if row is not None else None
        out[f"edges__{c}"] = F.expr(
            "CAST(array(" + ", ".join(f"{float(x)!r}D" for x in e) + ") AS ARRAY<DOUBLE>)" if e is not None
            else "CAST(NULL AS ARRAY<DOUBLE>)"
        )
        for k in PARAMS:
            v = row[f"{k}__{c}"] if row is not None else None
            typ = "int" if k == "nb" else "double"
            out[f"{k}__{c}"] = F.lit(None if v is None else (int(v) if k == "nb" else float(v))).cast(typ)
    return out


def summarize(rows: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """One row per ``keys`` group of rows carrying the edge parameters of every feature.

    rows_count, positive_rate, and per feature the mean, the count in each of ``bins`` bins and
    the out-of-range count. Rows are unpivoted to (keys, feature, bin) and counted with map-side
    partial aggregation, so the shuffle carries at most one row per group, feature and bin from
    each task; a second, tiny aggregation folds the bins of each feature into arrays.
    """
    k = [_q(c) for c in keys]
    # Bin indexes are computed in a projection (compiled with the scan) before the unpivot, whose
    # generator would otherwise evaluate them row by row.
    guessed = rows.selectExpr(
        *k, "label", *[_q(c) for c in FEATURES], *[_q(p) for p in param_columns()],
        *[f"CASE WHEN {_q(c)} >= {_p('lo', c)} AND {_q(c)} <= {_p('hi', c)} THEN {bin_guess_sql(_q(c), c)} END "
          f"AS {_q('g__' + c)}" for c in FEATURES],
    )
    binned = guessed.selectExpr(
        *k, "label", *[_q(c) for c in FEATURES],
        *[f"{bin_index_sql(_q(c), c, _q('g__' + c))} AS {_q('bin__' + c)}" for c in FEATURES],
    )
    stack = ", ".join(f"{i}, {_q(c)}, {_q('bin__' + c)}" for i, c in enumerate(FEATURES))
    long = binned.selectExpr(*k, "label", f"stack({len(FEATURES)}, {stack}) AS (feature_index, value, bin)")
    cells = long.groupBy(*keys, "feature_index", "bin").agg(
        F.expr("count(1) AS n"), F.expr("count(value) AS n_values"), F.expr("sum(value) AS value_sum"),
        F.expr("sum(IF(feature_index = 0, label, NULL)) AS label_sum"),
        F.expr("count(IF(feature_index = 0, label, NULL)) AS label_n"),
    )
    per_feature = cells.groupBy(*keys, "feature_index").agg(
        F.expr("sum(n) AS rows_count"), F.expr("sum(value_sum) / sum(n_values) AS mean"),
        F.expr("coalesce(sum(IF(bin = -1, n, 0)), 0) AS oor"),
        F.expr(f"transform(sequence(0, {bins - 1}), i -> coalesce(aggregate(filter(collect_list(named_struct('b', bin, 'n', n)), "
               "x -> x.b = i), CAST(0 AS BIGINT), (a, x) -> a + x.n), CAST(0 AS BIGINT))) AS counts"),
        F.expr("sum(label_sum) AS label_sum"), F.expr("sum(label_n) AS label_n"),
    )
    aggs = ["max(IF(feature_index = 0, rows_count, NULL)) AS rows_count",
            "max(IF(feature_index = 0, label_sum / label_n, NULL)) AS positive_rate"]
    for i, c in enumerate(FEATURES):
        aggs += [f"max(IF(feature_index = {i}, mean, NULL)) AS {_q('mean__' + c)}",
                 f"max(IF(feature_index = {i}, counts, NULL)) AS {_q('counts__' + c)}",
                 f"max(IF(feature_index = {i}, oor, NULL)) AS {_q('oor__' + c)}"]
    return per_feature.groupBy(*keys).agg(*[F.expr(a) for a in aggs])


def _trim_counts_sql(counts: str, edges: str) -> str:
    """Counts for the bins the edges define; all zeros when the batch had no rows."""
    n = f"(size({edges}) - 1)"
    return (f"CASE WHEN {edges} IS NOT NULL THEN coalesce(slice({counts}, 1, {n}), "
            f"array_repeat(CAST(0 AS BIGINT), {n})) END")


def with_shares(df: DataFrame, counts: dict[str, str]) -> DataFrame:
    """Add floored, renormalised shares for each counts column: max(count / max(total, 1), 1e-6)
    divided by the sum of those values, in bin order. Intermediate steps are separate columns so
    each array expression is evaluated once per row."""
    df = df.withColumns({f"_{k}_tot": F.expr(f"aggregate({_q(v)}, CAST(0 AS BIGINT), (a, x) -> a + x)")
                         for k, v in counts.items()})
    df = df.withColumns({f"_{k}_fl": F.expr(
        f"transform({_q(v)}, c -> greatest(c / greatest({_q('_' + k + '_tot')}, 1), {SHARE_FLOOR!r}D))"
    ) for k, v in counts.items()})
    df = df.withColumns({f"_{k}_norm": F.expr(f"aggregate({_q('_' + k + '_fl')}, 0.0D, (a, x) -> a + x)")
                         for k in counts})
    return df.withColumns({k: F.expr(f"transform({_q('_' + k + '_fl')}, x -> x / {_q('_' + k + '_norm')})")
                           for k in counts})


def psi_sql(cur: str, ref: str) -> str:
    """sum over bins of (cur - ref) * ln(cur / ref), summed in bin order."""
    return f"aggregate(zip_with({cur}, {ref}, (c, r) -> (c - r) * ln(c / r)), 0.0D, (a, x) -> a + x)"


def with_shares_and_psi(wide: DataFrame) -> DataFrame:
    """Per feature on the wide pair row: trimmed counts, both sides' shares and the PSI."""
    wide = wide.withColumns({
        **{f"cc__{c}": F.expr(_trim_counts_sql(_q("counts__" + c), _q("ref_edges__" + c))) for c in FEATURES},
        **{f"rc__{c}": F.expr(_trim_counts_sql(_q("ref_counts__" + c), _q("ref_edges__" + c))) for c in FEATURES},
    })
    counts = {**{f"cshare__{c}": f"cc__{c}" for c in FEATURES}, **{f"rshare__{c}": f"rc__{c}" for c in FEATURES}}
    wide = with_shares(wide, counts)
    return wide.withColumns({
        f"psi__{c}": F.expr(f"CASE WHEN {_q('ref_edges__' + c)} IS NOT NULL THEN "
                            f"{psi_sql(_q('cshare__' + c), _q('rshare__' + c))} END")
        for c in FEATURES
    })


class DriftRun:
    """One drift comparison of many current batches, each against its reference batch.

    ``features`` holds the rows of every batch involved. Either ``reference`` names one batch that
    every batch in ``features`` is compared with, or ``pairs`` maps ``batch_id`` (current) to
    ``reference_batch_id``, with ``n_pairs`` its checked size. A current batch without rows is
    compared as zero rows: null rates and uniform shares. With ``state``, a kept ``reference_state`` of the
    reference batch, the batch's rows aren't read; ``current_ids`` then says what is compared.

    One reference: its edges (11 features x at most ``bins + 1`` doubles) are computed from the
    reference rows alone and inlined as literals, so the main pass is a scan, a projection and
    one aggregation. Pairs: the edges of every pair a row belongs to (as current batch, or as its
    own reference) are joined to it, broadcast when the pairs table is small enough.
    """

    KEYS = ["batch_id", "reference_batch_id"]

    def __init__(self, features: DataFrame, reference: int | None = None, pairs: DataFrame | None = None,
                 bins: int = DEFAULT_BINS, n_pairs: int | None = None, current_ids: DataFrame | None = None,
                 state: DataFrame | None = None):
        if (reference is None) == (pairs is None):
            raise ValueError("give either one reference batch or a pairs table")
        self.bins = bins
        small = reference is not None or (n_pairs is not None and n_pairs <= BROADCAST_PAIRS_LIMIT)
        ref_edge_cols = [F.col(f"edges__{c}").alias(f"ref_edges__{c}") for c in FEATURES]
        if reference is not None:
            ref = F.lit(reference).cast("long")
            if state is not None:
                features = features.where(F.col("batch_id") != ref)
            edges_row = (wide_edges(features.where(F.col("batch_id") == ref), bins) if state is None else state).first()
            literals = edges_literals(edges_row)
            summary = materialize(summarize(features.withColumns({"reference_batch_id": ref, **literals}),
                                            self.KEYS, bins))
            # Current batches default to those with rows; a given id list may include empty ones.
            self.pairs = summary.select(*self.KEYS) if current_ids is None else current_ids.select(
                "batch_id", ref.alias("reference_batch_id"))
            ref_summary = summary.where(F.col("batch_id") == ref) if state is None else state
            refcols = _ref_columns(ref_summary).withColumns(
                {f"ref_{k}": v for k, v in literals.items()}
            )
        else:
            self.pairs = pairs.select(*self.KEYS)
            refs = self.pairs.select(F.col("reference_batch_id").alias("batch_id")).distinct()
            edges = wide_edges(features.join(refs, "batch_id", "left_semi"), bins)
            all_pairs = self.pairs.unionByName(
                refs.select("batch_id", F.col("batch_id").alias("reference_batch_id"))
            ).distinct()
            params = edges.select(F.col("batch_id").alias("reference_batch_id"), *param_columns())
            pe = all_pairs.join(params, "reference_batch_id")
            summary = materialize(summarize(features.join(F.broadcast(pe) if small else pe, "batch_id"),
                                            self.KEYS, bins))
            ref_summary = summary.where(F.col("batch_id") == F.col("reference_batch_id"))
            refcols = _ref_columns(ref_summary).join(
                edges.select(F.col("batch_id").alias("reference_batch_id"), *ref_edge_cols),
                "reference_batch_id", "right",
            )
        cur = self.pairs.join(summary, self.KEYS, "left")
        self.wide = with_shares_and_psi(
            cur.join(F.broadcast(refcols) if small else refcols, "reference_batch_id", "left")
        )

    def per_feature(self) -> DataFrame:
        """One row per (current batch, feature) with counts, shares, means and PSI."""
        parts = ", ".join(
            f"{i}, '{c}', `ref_edges__{c}`, `cc__{c}`, `cshare__{c}`, `oor__{c}`, `mean__{c}`, `ref_mean__{c}`, `psi__{c}`"
            for i, c in enumerate(FEATURES)
        )
        long = self.wide.selectExpr(
            "batch_id", "reference_batch_id",
            f"stack({len(FEATURES)}, {parts}) AS "
            "(feature_index, feature, edges, counts, shares, oor, current_mean, reference_mean, psi)",
        )
        return long.withColumn(
            "out_of_range_rows", F.expr("CASE WHEN edges IS NOT NULL THEN CAST(coalesce(oor, 0) AS BIGINT) END")
        )

    def _bins(self) -> DataFrame:
        return self.per_feature().where("edges IS NOT NULL").selectExpr(
            "batch_id", "feature_index", "feature", "edges", "shares",
            "posexplode(counts) AS (bin, count)",
        ).selectExpr(
            "batch_id", "feature_index", "feature", "CAST(bin AS INT) AS bin",
            "get(edges, bin) AS lo", "get(edges, bin + 1) AS hi", "count", "get(shares, bin) AS share",
        )

    def histogram(self) -> DataFrame:
        return self._bins().select("batch_id", "feature", "bin", "lo", "hi", "count")

    def shares(self) -> DataFrame:
        return self._bins().select("batch_id", "feature", "bin", "share")

    def feature_psi(self) -> DataFrame:
        return self.per_feature().select("batch_id", "reference_batch_id", "feature_index", "feature",
                                         "psi", "out_of_range_rows")

    def mean_shift(self) -> DataFrame:
        return self.per_feature().selectExpr(
            "batch_id", "reference_batch_id", "feature_index", "feature", "reference_mean", "current_mean",
            "current_mean - reference_mean AS mean_delta",
        )

    def rate_shift(self) -> DataFrame:
        return self.wide.selectExpr(
            "batch_id", "reference_batch_id",
            "CAST(coalesce(rows_count, 0) AS BIGINT) AS current_rows_count",
            "reference_positive_rate",
            "positive_rate AS current_positive_rate",
            "abs(positive_rate - reference_positive_rate) AS positive_rate_delta",
        )

    def verdict(self, psi_threshold: float = PSI_THRESHOLD,
                positive_rate_threshold: float = POSITIVE_RATE_THRESHOLD) -> DataFrame:
        """One row per current batch with max PSI, rate shift, verdict and per-feature results.

        ``degraded`` is max PSI >= psi_threshold or rate shift >= positive_rate_threshold; it is
        null when no feature has a PSI. Computed on the wide pair rows: no further shuffle.
        """
        results = "array(" + ", ".join(
            f"named_struct('feature_name', '{c}', 'psi', `psi__{c}`, 'reference_mean', `ref_mean__{c}`, "
            f"'current_mean', `mean__{c}`, 'mean_delta', `mean__{c}` - `ref_mean__{c}`)"
            for c in FEATURES
        ) + ")"
        oors = "array(" + ", ".join(
            f"CASE WHEN `ref_edges__{c}` IS NOT NULL THEN CAST(coalesce(`oor__{c}`, 0) AS BIGINT) END" for c in FEATURES
        ) + ")"
        w = self.wide.withColumns({
            "_max_psi": F.expr("array_max(array(" + ", ".join(f"`psi__{c}`" for c in FEATURES) + "))"),
            "_oor": F.expr(f"aggregate(filter({oors}, x -> x IS NOT NULL), CAST(NULL AS BIGINT), "
                           "(a, x) -> coalesce(a, 0) + x)"),
            "_rate_delta": F.expr("abs(positive_rate - reference_positive_rate)"),
        })
        return w.selectExpr(
            "batch_id", "reference_batch_id",
            "CAST(coalesce(rows_count, 0) AS BIGINT) AS current_rows_count",
            "reference_positive_rate",
            "positive_rate AS current_positive_rate",
            "_max_psi AS max_feature_psi",
            "_rate_delta AS positive_rate_delta",
            "_oor AS out_of_range_rows",
            f"CASE WHEN _max_psi IS NULL THEN CAST(NULL AS BOOLEAN) ELSE "
            f"(_max_psi >= {float(psi_threshold)!r}D OR coalesce(_rate_delta >= {float(positive_rate_threshold)!r}D, false)) "
            "END AS degraded",
            f"{results} AS feature_results",
        )


def materialize(summary: DataFrame) -> DataFrame:
    """Write the per-pair summary (one small row per batch pair) to the checkpoint folder.

    Both the current and the reference side read it, and the array arithmetic after it runs on
    these few rows; without this, the scan and aggregation of every row would run once per use.
    """
    from ledgerloop.session import cut_lineage

    return cut_lineage(summary)


def _ref_columns(ref_summary: DataFrame) -> DataFrame:
    return ref_summary.select(
        F.col("batch_id").alias("reference_batch_id"),
        F.col("positive_rate").alias("reference_positive_rate"),
        *[F.col(f"mean__{c}").alias(f"ref_mean__{c}") for c in FEATURES],
        *[F.col(f"counts__{c}").alias(f"ref_counts__{c}") for c in FEATURES],
    )


def _feature_map_sql(template: str, keep_nulls: bool = False) -> str:
    """Map feature -> value in feature order; features whose value is null are left out unless kept."""
    entries = ", ".join(f"named_struct('key', '{c}', 'value', {template.format(c=c)})" for c in FEATURES)
    return f"map_from_entries(filter(array({entries}), s -> {str(keep_nulls).lower()} OR s.value IS NOT NULL))"


def profiles(features: DataFrame, bins: int = DEFAULT_BINS, n_batches: int | None = None) -> DataFrame:
    """Each batch's own drift profile: row count, positive rate and per-feature maps.

    The batch's edges come from its own min and max; one join of rows to their batch's edges
    (broadcast when ``n_batches`` is checked small) and one aggregation.
    """
    return profile_of(reference_state(features, bins, n_batches))


def reference_state(features: DataFrame, bins: int = DEFAULT_BINS, n_batches: int | None = None) -> DataFrame:
    """Per batch everything that later checks need to compare others with it: its edges, counts, means and rates."""
    edges = wide_edges(features, bins)
    small = n_batches is not None and n_batches <= BROADCAST_PAIRS_LIMIT
    params = edges.select("batch_id", *param_columns())
    rows = features.join(F.broadcast(params) if small else params, "batch_id")
    return summarize(rows, ["batch_id"], bins).join(edges, "batch_id")


def profile_of(state: DataFrame) -> DataFrame:
    """The drift profile of each batch with a ``reference_state``."""
    summary = state
    summary = summary.withColumns({
        f"cc__{c}": F.expr(_trim_counts_sql(_q("counts__" + c), _q("edges__" + c))) for c in FEATURES
    })
    summary = with_shares(summary, {f"share__{c}": f"cc__{c}" for c in FEATURES})
    return summary.selectExpr(
        "batch_id", "rows_count", "positive_rate",
        f"{_feature_map_sql('`mean__{c}`', keep_nulls=True)} AS numeric_feature_means",
        f"{_feature_map_sql('`edges__{c}`')} AS numeric_feature_bins",
        f"{_feature_map_sql('`share__{c}`')} AS numeric_feature_distributions",
    )
