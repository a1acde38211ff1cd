"""Threshold, keyed-sum and correlation jobs over shared tables and the upload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.vectors import dense_values, sparse_parts
from brook.operators.correlation import correlation_matrix, feature_columns
from brook.operators.distribution import approx_tail_threshold, tail_threshold_summary, threshold_bands
from brook.operators.keyed import keyed_sum
from brook.operators.regression import LinearModel, fit_linear
from brook.session import run_folder
from brook.sources.text import read_table

TAIL = 0.125
FEATURE_WIDTH = 8
EMBEDDING_WIDTH = 64
LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def part_size_threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``threshold, low, mid, high`` over ``part.p_size``, counting rows with a ``p_name``."""
    part = read_table(spark, tables_dir, "part").select("p_name", "p_size")
    return threshold_bands(part, "p_size", "p_name", TAIL, label="p_size")


def upload_size_threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``threshold, low, mid, high`` over ``upload_files.size_bytes``, deleted files included."""
    files = read_table(spark, tables_dir, "upload_files").select("file_name", "size_bytes")
    return threshold_bands(files, "size_bytes", "file_name", TAIL, label="size_bytes")


def orders_price_tail_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``threshold, total, above``: lowest order price with at most 12.5% of orders above it."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_totalprice")
    return tail_threshold_summary(orders, "o_totalprice", "o_orderkey", TAIL)


def approx_orders_price_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, threshold``: approximate 12.5% upper-tail order price."""
    orders = read_table(spark, tables_dir, "orders").select("o_totalprice")
    return approx_tail_threshold(orders, "o_totalprice", TAIL)


def upload_bytes_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, files, bytes`` per owner of ``upload_files``."""
    files = read_table(spark, tables_dir, "upload_files").select("user_id", "size_bytes")
    return keyed_sum(files, ["user_id"], F.col("size_bytes"), count_name="files", sum_name="bytes")


def upload_duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``md5, files, owners, size_bytes, wasted_bytes`` for content stored more than once.

    Files with the same ``md5`` hold the same content; every copy after the first wastes its
    size. Deleted files are left out, since their storage is being released. Aggregated
    before the shuffle, so one very common content costs one row per partition.
    """
    files = read_table(spark, tables_dir, "upload_files").where(~F.col("deleted"))
    per_content = files.groupBy("md5").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("user_id").alias("owners"),
        F.max("size_bytes").alias("size_bytes"),
    )
    return per_content.where(F.col("files") > 1).select(
        "md5", "files", "owners", "size_bytes", ((F.col("files") - 1) * F.col("size_bytes")).alias("wasted_bytes")
    )


# Above this many users the account table is joined with a shuffle instead of broadcast.
BROADCAST_USER_LIMIT = 2_000_000


def upload_orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, files, bytes`` per owner id that has files but no account in ``upload_users``.

    The files are first summed per owner, so the anti join sees one row per owner; the
    account ids are broadcast only after counting them.
    """
    files = read_table(spark, tables_dir, "upload_files").select("user_id", "size_bytes")
    per_owner = keyed_sum(files, ["user_id"], F.col("size_bytes"), count_name="files", sum_name="bytes")
    users = read_table(spark, tables_dir, "upload_users").select("user_id").distinct()
    if users.count() <= BROADCAST_USER_LIMIT:
        users = F.broadcast(users)
    return per_owner.join(users, per_owner["user_id"].eqNullSafe(users["user_id"]), "left_anti")


def user_quota_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, username, files, used_bytes, quota_bytes, used_share, over_quota`` for every account.

    Only files that aren't deleted count. They are summed per owner before the join, so an owner of very many files is one row there.
    """
    live = read_table(spark, tables_dir, "upload_files").where(~F.col("deleted")).select("user_id", "size_bytes")
    used = keyed_sum(live, ["user_id"], F.col("size_bytes"), count_name="files", sum_name="used_bytes")
    users = read_table(spark, tables_dir, "upload_users").select("user_id", "username", "quota_bytes")
    used_bytes = F.coalesce("used_bytes", F.lit(0))
    return users.join(used, "user_id", "left").select(
        "user_id",
        "username",
        F.coalesce("files", F.lit(0)).alias("files"),
        used_bytes.alias("used_bytes"),
        "quota_bytes",
        F.try_divide(used_bytes.cast("double"), F.col("quota_bytes")).alias("used_share"),
        (used_bytes > F.col("quota_bytes")).alias("over_quota"),
    )


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows")


def dense_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, dense``: each vector as an array of eight doubles."""
    rows = _features(spark, tables_dir)
    return rows.select("row_id", dense_values(F.col("features"), FEATURE_WIDTH).alias("dense"))


def sparse_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, size, indices, values``: each vector in sparse form."""
    dense = dense_feature_vectors(spark, tables_dir)
    size, indices, values = sparse_parts(F.col("dense"))
    present = F.col("dense").isNotNull()
    return dense.select(
        "row_id",
        F.when(present, size).alias("size"),
        F.when(present, indices).alias("indices"),
        F.when(present, values).alias("values"),
    )


def _feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _features(spark, tables_dir).where(F.col("features").isNotNull())
    return rows.select(*feature_columns(dense_values(F.col("features"), FEATURE_WIDTH), FEATURE_WIDTH))


def feature_pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``i, j, r``: Pearson matrix of the eight features, dense and sparse rows mixed."""
    return correlation_matrix(_feature_table(spark, tables_dir), [f"f{k}" for k in range(FEATURE_WIDTH)], "pearson")


def feature_spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``i, j, r``: Spearman matrix of the eight features, ties given average ranks."""
    return correlation_matrix(_feature_table(spark, tables_dir), [f"f{k}" for k in range(FEATURE_WIDTH)], "spearman")


def feature_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, actual, predicted``: feature 5 of each row, and what a linear model of the other features makes it.

    Rows far from their prediction break the usual relation. The model is stored first and applied as stored.
    """
    values = dense_values(F.col("features"), FEATURE_WIDTH)
    rows = _features(spark, tables_dir).select("row_id", *feature_columns(values, FEATURE_WIDTH))
    for k in range(FEATURE_WIDTH):
        rows = rows.where(F.abs(f"f{k}") < float("inf"))
    path = f"{run_folder(spark, 'feature_linear_fit')}/model"
    fit_linear(rows, "f5", [f"f{k}" for k in range(FEATURE_WIDTH) if k != 5]).save(spark, path)
    model = LinearModel.load(spark, path)
    return rows.select("row_id", F.col("f5").alias("actual"), model.predicted().alias("predicted"))


def embedding_pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``i, j, r``: Pearson matrix of the 64 embedding dimensions."""
    emb = read_table(spark, tables_dir, "embeddings").select("embedding")
    complete = emb.where(
        (F.size("embedding") == EMBEDDING_WIDTH) & ~F.exists("embedding", lambda x: x.isNull())
    )
    wide = complete.select(*feature_columns(F.col("embedding"), EMBEDDING_WIDTH))
    return correlation_matrix(wide, [f"f{k}" for k in range(EMBEDDING_WIDTH)], "pearson")


def _lineitem_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = read_table(spark, tables_dir, "lineitem").select(*LINEITEM_MEASURES)
    # Plain null checks reach the Parquet scan as pushed filters; dropna() would not.
    complete = F.col(LINEITEM_MEASURES[0]).isNotNull()
    for measure in LINEITEM_MEASURES[1:]:
        complete = complete & F.col(measure).isNotNull()
    return items.where(complete)


def lineitem_pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``i, j, r``: Pearson matrix of quantity, extended price, discount and tax."""
    return correlation_matrix(_lineitem_measures(spark, tables_dir), list(LINEITEM_MEASURES), "pearson")


def lineitem_spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``i, j, r``: Spearman matrix of the four lineitem measures."""
    return correlation_matrix(_lineitem_measures(spark, tables_dir), list(LINEITEM_MEASURES), "spearman")


# SQL stating each result (DuckDB, tables as views under their names).

def _numeric_threshold_sql(table: str, key: str, counted: str) -> str:
    return f"""
    SELECT min({key}) FILTER (WHERE {key} IS NOT NULL AND
           CASE WHEN total = 0 THEN NULL ELSE (total - current)::DOUBLE / total END <= 0.125) AS threshold,
           any_value(total) AS total,
           max(total - current) FILTER (WHERE {key} IS NOT NULL AND
           CASE WHEN total = 0 THEN NULL ELSE (total - current)::DOUBLE / total END <= 0.125) AS above
    FROM (
        SELECT {key}, count({counted}) OVER () AS total,
               count({counted}) OVER (ORDER BY {key} ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current
        FROM {table}
    )
    """


def _bands_sql(threshold: str, label: str) -> str:
    half = f"({threshold} // 2)"
    return (
        f"'0<{label}<=' || {half} AS low, {half} || '<{label}<=' || ({half} * 2) AS mid, "
        f"'{label}>' || ({half} * 2) AS high"
    )


PART_SIZE_THRESHOLD_BANDS_SQL = f"""
SELECT threshold, {_bands_sql('threshold', 'p_size')} FROM ({_numeric_threshold_sql('part', 'p_size', 'p_name')})
"""

UPLOAD_SIZE_THRESHOLD_BANDS_SQL = f"""
SELECT threshold, {_bands_sql('threshold', 'size_bytes')}
FROM ({_numeric_threshold_sql('upload_files', 'size_bytes', 'file_name')})
"""

ORDERS_PRICE_TAIL_THRESHOLD_SQL = f"""
SELECT threshold, coalesce(total, 0)::BIGINT AS total, above::BIGINT AS above
FROM ({_numeric_threshold_sql('orders', 'o_totalprice', 'o_orderkey')})
"""

UPLOAD_BYTES_BY_USER_SQL = """
SELECT user_id, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS bytes FROM upload_files GROUP BY user_id
"""

_DENSE_SQL = """
CASE WHEN features IS NULL THEN NULL
     WHEN features.type = 1 THEN features."values"
     ELSE list_transform(range(8), lambda k: coalesce(features."values"[list_position(features.indices, k::INT)], 0.0))
END
"""

DENSE_FEATURE_VECTORS_SQL = f"SELECT row_id, {_DENSE_SQL} AS dense FROM feature_rows"

SPARSE_FEATURE_VECTORS_SQL = f"""
SELECT row_id,
       len(dense)::INT AS size,
       list_filter(range(len(dense)), lambda k: dense[k + 1] <> 0.0)::INT[] AS indices,
       list_transform(list_filter(range(len(dense)), lambda k: dense[k + 1] <> 0.0), lambda k: dense[k + 1]) AS "values"
FROM ({DENSE_FEATURE_VECTORS_SQL})
"""


def _pearson_sql(long_sql: str) -> str:
    """Pearson cells over ``rid, i, x`` rows: a self-join per row id, then ``corr`` per pair."""
    return f"""
    WITH long AS ({long_sql})
    SELECT a.i::INT AS i, b.i::INT AS j,
           CASE WHEN a.i = b.i THEN 1.0
                WHEN var_pop(a.x) = 0 OR var_pop(b.x) = 0 THEN 'NaN'::DOUBLE
                ELSE corr(a.x, b.x) END AS r
    FROM long AS a JOIN long AS b ON a.rid = b.rid
    GROUP BY a.i, b.i
    """


def _ranked_sql(long_sql: str) -> str:
    """``rid, i, x`` with x replaced by its average rank within feature i."""
    return f"""
    SELECT rid, i, rank() OVER (PARTITION BY i ORDER BY x) + (count(*) OVER (PARTITION BY i, x) - 1) / 2.0 AS x
    FROM ({long_sql})
    """


_FEATURE_LONG_SQL = f"""
    SELECT row_id AS rid, unnest(range(8)) AS i, unnest({_DENSE_SQL}) AS x FROM feature_rows WHERE features IS NOT NULL
"""

FEATURE_PEARSON_MATRIX_SQL = _pearson_sql(_FEATURE_LONG_SQL)
FEATURE_SPEARMAN_MATRIX_SQL = _pearson_sql(_ranked_sql(_FEATURE_LONG_SQL))

EMBEDDING_PEARSON_MATRIX_SQL = _pearson_sql("""
    SELECT vec_id AS rid, unnest(range(64)) AS i, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda v: v IS NULL)) = 0
""")

_LINEITEM_LONG_SQL = """
    SELECT rid, unnest(range(4)) AS i, unnest([l_quantity, l_extendedprice, l_discount, l_tax]) AS x
    FROM (SELECT row_number() OVER () AS rid, * FROM lineitem
          WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL)
"""

LINEITEM_PEARSON_MATRIX_SQL = _pearson_sql(_LINEITEM_LONG_SQL)
LINEITEM_SPEARMAN_MATRIX_SQL = _pearson_sql(_ranked_sql(_LINEITEM_LONG_SQL))

UPLOAD_DUPLICATE_CONTENT_SQL = """
SELECT md5, count(*)::BIGINT AS files, count(DISTINCT user_id)::BIGINT AS owners, max(size_bytes) AS size_bytes,
       ((count(*) - 1) * max(size_bytes))::BIGINT AS wasted_bytes
FROM upload_files WHERE NOT deleted GROUP BY md5 HAVING count(*) > 1
"""

UPLOAD_ORPHAN_FILES_SQL = """
SELECT user_id, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS bytes
FROM upload_files AS f
WHERE NOT EXISTS (SELECT 1 FROM upload_users AS u WHERE u.user_id IS NOT DISTINCT FROM f.user_id)
GROUP BY user_id
"""

USER_QUOTA_REPORT_SQL = """
SELECT u.user_id, username, count(f.file_id)::BIGINT AS files, coalesce(sum(size_bytes), 0)::BIGINT AS used_bytes, quota_bytes,
       coalesce(sum(size_bytes), 0)::DOUBLE / nullif(quota_bytes, 0) AS used_share, coalesce(sum(size_bytes), 0) > quota_bytes AS over_quota
FROM upload_users AS u LEFT JOIN upload_files AS f ON f.user_id = u.user_id AND NOT f.deleted
GROUP BY u.user_id, username, quota_bytes
"""
