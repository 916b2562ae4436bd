"""Suggest a product category code from a product name.

Learned from staging rows with plain aggregations:

* name votes: for each exact product name, its most frequent code and that
  code's share of the name's rows;
* a multinomial naive Bayes model over lower-cased name tokens: rows per
  code (prior) and token occurrences per (token, code).

Suggestions, in order of preference: a code that only lost its leading zero
('9' for a known '09'); the majority code of the exact name when it holds
at least ``min_share`` of that name's rows; the naive Bayes code among the
codes that share a token with the name; the most frequent code.

Scoring is sparse: a line is joined to the (token, code) counts of its own
tokens only, so the work is proportional to the tokens present, and each
line's best code is picked by an aggregation (max of a struct), not a
window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def name_tokens(col: Column | str) -> Column:
    """Distinct lower-case letter/digit runs of a name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_distinct(F.filter(F.split(F.lower(c), TOKEN_SPLIT), lambda t: t != ""))


@dataclass
class CodeModel:
    codes: DataFrame  # product_code, n_rows, log_prior, log_missing
    name_votes: DataFrame  # product, top_code, share
    token_weights: DataFrame  # token, product_code, gain
    default_code: str


def train(rows: DataFrame, alpha: float = 1.0) -> CodeModel:
    """Learn from rows with ``product`` and ``product_code``."""
    labelled = rows.select("product", "product_code").where(
        F.col("product").isNotNull() & F.col("product_code").isNotNull()
    )
    per_name = labelled.groupBy("product", "product_code").agg(F.count(F.lit(1)).alias("n"))
    name_votes = per_name.groupBy("product").agg(
        F.max(F.struct("n", F.col("product_code"))).alias("top"), F.sum("n").alias("total")
    ).select("product", F.col("top.product_code").alias("top_code"), (F.col("top.n") / F.col("total")).alias("share"))

    token_counts = (
        per_name.select("product_code", "n", F.explode(name_tokens("product")).alias("token"))
        .groupBy("token", "product_code")
        .agg(F.sum("n").alias("c"))
    )
    stats = token_counts.agg(F.countDistinct("token").alias("v")).first()
    vocabulary = max(stats["v"] or 0, 1)
    per_code = per_name.groupBy("product_code").agg(F.sum("n").alias("n_rows"))
    tokens_per_code = token_counts.groupBy("product_code").agg(F.sum("c").alias("t"))
    total = per_code.agg(F.sum("n_rows")).first()[0] or 1
    codes = per_code.join(tokens_per_code, "product_code", "left").select(
        "product_code",
        "n_rows",
        F.log(F.col("n_rows") / F.lit(total)).alias("log_prior"),
        # log-probability of a token never seen with the code
        F.log(F.lit(alpha) / (F.coalesce("t", F.lit(0)) + F.lit(alpha * vocabulary))).alias("log_missing"),
    )
    # extra log-probability of a token seen c times with the code, over an unseen one
    token_weights = token_counts.select(
        "token", "product_code", (F.log(F.col("c") + F.lit(alpha)) - F.log(F.lit(alpha))).alias("gain")
    )
    default = per_code.orderBy(F.desc("n_rows"), "product_code").first()["product_code"]
    return CodeModel(codes, name_votes, token_weights, default)


def suggest(model: CodeModel, lines: DataFrame, key: list[str], min_share: float = 0.5) -> DataFrame:
    """For each line (identified by ``key``) with ``product`` and
    ``product_code``, a suggested code with its method and confidence."""
    codes = F.broadcast(model.codes.select("product_code", "log_prior", "log_missing"))
    known = codes.select(F.col("product_code").alias("known_code"))

    base = lines.select(*key, "product", "product_code")
    repaired = base.join(known, F.concat(F.lit("0"), F.trim("product_code")) == F.col("known_code"), "left").select(
        *key, F.col("known_code").alias("zero_code")
    )
    by_name = base.join(model.name_votes, "product", "left").select(*key, "top_code", "share")

    tokens = base.select(*key, F.explode(name_tokens("product")).alias("token"))
    n_tokens = tokens.groupBy(*key).agg(F.count(F.lit(1)).alias("n_tok"))
    matched = (
        tokens.join(model.token_weights, "token")
        .groupBy(*key, "product_code")
        .agg(F.sum("gain").alias("gain"))
        .join(codes, "product_code")
        .join(n_tokens, key)
        .select(*key, "product_code", (F.col("log_prior") + F.col("n_tok") * F.col("log_missing") + F.col("gain")).alias("score"))
    )
    top = matched.groupBy(*key).agg(F.max(F.struct("score", F.col("product_code"))).alias("b"))
    # share of the best code in the softmax over the scored codes, computed stably
    spread = (
        matched.join(top.select(*key, F.col("b.score").alias("top_score")), key)
        .groupBy(*key)
        .agg(F.sum(F.exp(F.col("score") - F.col("top_score"))).alias("z"))
    )
    best = top.join(spread, key).select(
        *key, F.col("b.product_code").alias("nb_code"), (F.lit(1.0) / F.col("z")).alias("nb_conf")
    )

    joined = base.join(repaired, key, "left").join(by_name, key, "left").join(best, key, "left")
    method = (
        F.when(F.col("zero_code").isNotNull(), F.lit("leading_zero"))
        .when(F.col("share") >= min_share, F.lit("name"))
        .when(F.col("nb_code").isNotNull(), F.lit("tokens"))
        .otherwise(F.lit("most_frequent"))
    )
    code = F.coalesce(
        F.col("zero_code"),
        F.when(F.col("share") >= min_share, F.col("top_code")),
        F.col("nb_code"),
        F.lit(model.default_code),
    )
    confidence = (
        F.when(F.col("zero_code").isNotNull(), F.lit(1.0))
        .when(F.col("share") >= min_share, F.col("share"))
        .when(F.col("nb_code").isNotNull(), F.col("nb_conf"))
        .otherwise(F.lit(0.0))
    )
    return joined.select(
        *key, "product", "product_code", code.alias("suggested_code"), method.alias("method"),
        confidence.cast("double").alias("confidence"),
    )
