"""Mine error message templates, with wildcards for object names, values and stack traces.

This follows the two steps of log abstraction (Jiang, Hassan, Hamann and Flora, 2008). First, tokens
that look like data are masked with wildcards. Then messages that differ in a single word are merged,
which finds the parameters that look like ordinary words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.states import is_failure
from runwatch.operators.joins import lookup_join
from runwatch.operators.runs import filter_not_null
from runwatch.schemas import TASK
from runwatch.storage.scratch import snapshot

NAME, VALUE, TRACE = WILDCARDS = ("<name>", "<value>", "<trace>")

_TRACE = r"(?:\r?\n[ \t][^\r\n]*+)++"
_QUOTED = r"""(?<!\w)(?:'[^'\n]*+'|"[^"\n]*+")(?!\w)"""
_WORD = r"[/\\]{0,2}+\w++(?:[-.:/\\]\w++)*+"
# Tokenization is lossless: every character belongs to exactly one token.
_TOKEN = rf"(?sU){_TRACE}|{_QUOTED}|{'|'.join(WILDCARDS)}|{_WORD}|."


def mine_templates(history: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return every failure that has an error message, with its ``template`` and ``parameters``.

    Substituting the parameters for the wildcards, in order, reconstructs the message. A word becomes
    a wildcard if otherwise identical messages have a name, or at least ``min_variants`` distinct
    words, at its position.
    """
    failures = filter_not_null(history.filter(is_failure()), "error_message")
    messages = snapshot(
        failures.groupBy("error_message")
        .agg(F.count("*").alias("rows"))
        .withColumn("tokens", F.regexp_extract_all("error_message", F.lit(_TOKEN), 0))
        .withColumn("shape", F.transform("tokens", _mask_token))
        .withColumn("shape_id", F.md5(F.array_join("shape", "")))
    )
    variable_positions = _find_variable_positions(
        messages.select("shape_id", "shape").distinct(), min_variants
    )
    template_tokens = F.transform(
        "shape",
        lambda token, i: F.when(F.array_contains("varying", i), NAME).otherwise(token),
    )
    parameters = F.zip_with(
        "tokens", "slots", lambda token, slot: F.when(slot.isin(*WILDCARDS), token)
    )
    parsed_df = (
        lookup_join(messages, variable_positions, ["shape_id"], "left")
        .withColumn("slots", template_tokens)
        .select(
            "error_message",
            "rows",
            F.array_join("slots", "").alias("template"),
            F.array_compact(parameters).alias("parameters"),
        )
    )
    template_counts = parsed_df.groupBy("template").agg(
        F.sum("rows").alias("template_rows")
    )
    return lookup_join(
        failures,
        lookup_join(parsed_df, template_counts, ["template"]),
        ["error_message"],
    ).select(
        "query_id",
        *TASK,
        "completed_time",
        "error_code",
        F.xxhash64("template").alias("template_id"),
        "template",
        "template_rows",
        "parameters",
    )


def _mask_token(token: Column) -> Column:
    """Replace a token that looks like a trace, value or name with its wildcard; leave others unchanged."""
    return (
        F.when(token == " ", token)
        .when(token.rlike(r"\A\r?\n[ \t]"), TRACE)
        .when(token.rlike(r"""\A(?:\d|['"<][^\n])"""), VALUE)
        .when(token.rlike(r"(?U)\w[\d_]|[_.:/\\]\w|-\d"), NAME)
        .otherwise(token)
    )


def _find_variable_positions(
    masked_messages: DataFrame, min_variants: int
) -> DataFrame:
    """Return the variable word positions per masked message, omitting messages that have none."""
    # The XOR of all other token hashes identifies a word's context in constant space.
    token_hashes = F.transform("shape", lambda token, i: F.xxhash64(token, i))
    message_hash = F.aggregate(
        token_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    words = (
        masked_messages.withColumn("whole", message_hash)
        .select("shape_id", "whole", F.posexplode("shape").alias("position", "token"))
        .filter((F.col("token") == NAME) | F.col("token").rlike(r"\A\p{L}"))
        .withColumn(
            "context", F.col("whole").bitwiseXOR(F.xxhash64("token", "position"))
        )
    )
    variable_contexts = (
        words.groupBy("context")
        .agg(
            F.count("*").alias("variants"),
            F.bool_or(F.col("token") == NAME).alias("has_name"),
        )
        .filter(
            (F.col("variants") >= min_variants) | F.expr("has_name AND variants > 1")
        )
    )
    return (
        lookup_join(words, variable_contexts, ["context"], "left_semi")
        .groupBy("shape_id")
        .agg(F.collect_list("position").alias("varying"))
    )
