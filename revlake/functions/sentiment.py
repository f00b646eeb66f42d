"""Lexicon sentiment scoring as native Spark expressions.

A review's score is the mean of its *hits*.  Tokens are the matches of
``[a-z]+('[a-z]+)?`` in the lower-cased text.  A hit is a token whose lexicon
role is ``word``; its value is ``polarity / 100``.  An intensifier right before
the hit multiplies it by ``factor / 10``; a negator right before the hit, or
right before that intensifier, multiplies it by -0.5.  Each hit is clamped to
[-1, 1].  No hits, or empty text, scores 0.0.

Hits are kept as integers in units of 1e-4 and divided once at the end, so
the score is exact and independent of evaluation order.  The label compares
the integer sum with the hit count, so the ``0.1`` and ``-0.1`` bounds are
exact too (both are ``neutral``).

The lexicon is passed as data, in the form the caller chooses.  :class:`Lexicon`
holds it as three small maps compiled into the query plan; building one from a
table checks the table size first, so an unexpectedly large table is never pulled
to the driver.  :class:`LexiconTable` joins a table of any size.  Both read the
same terms and give the same scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token shape: ASCII letters with at most one inner apostrophe part ("isn't").
TOKEN_PATTERN = "[a-z]+(?:'[a-z]+)?"

# Hit values are integers in units of 1e-4; a clamped hit lies in [-HIT_UNIT, HIT_UNIT].
HIT_UNIT = 10000

# Lexicons compiled into expressions are capped at this many terms.
MAX_INLINE_TERMS = 5000

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)


def lexicon_terms(table: DataFrame) -> DataFrame:
    """The usable rows of a lexicon table, one for each term and role.

    Terms count exactly as stored.  Words without polarity and intensifiers without factor
    are left out; of a term listed twice in one role the larger value holds.
    """
    usable = (
        ((F.col("role") == "word") & F.col("polarity").isNotNull())
        | ((F.col("role") == "intensifier") & F.col("factor").isNotNull())
        | (F.col("role") == "negator")
    )
    rows = table.filter(usable & F.col("term").isNotNull())
    return rows.groupBy("term", "role").agg(F.max("polarity").cast("int").alias("polarity"), F.max("factor").cast("int").alias("factor"))


@dataclass(frozen=True)
class Lexicon:
    """Sentiment lexicon: word polarities (hundredths), intensifier factors (tenths), negators."""

    words: dict[str, int]
    intensifiers: dict[str, int]
    negators: frozenset[str]

    @classmethod
    def from_table(cls, table: DataFrame, max_terms: int = MAX_INLINE_TERMS) -> "Lexicon":
        """Read a ``(term, role, polarity, factor)`` table, refusing tables above ``max_terms`` terms."""
        rows = lexicon_terms(table).limit(max_terms + 1).collect()
        if len(rows) > max_terms:
            raise ValueError(f"lexicon has more than {max_terms} terms; score with LexiconTable(table) instead")
        of_role = lambda role: [r for r in rows if r["role"] == role]
        return cls(
            {r["term"]: r["polarity"] for r in of_role("word")},
            {r["term"]: r["factor"] for r in of_role("intensifier")},
            frozenset(r["term"] for r in of_role("negator")),
        )


@dataclass(frozen=True)
class LexiconTable:
    """A lexicon too large to inline, scored by joining exploded tokens with it.

    Spark picks the join strategy from the table's size: a lexicon under the
    broadcast threshold is broadcast, a larger one is shuffled by term (hot
    terms are split by adaptive skew handling).
    """

    table: DataFrame

    def parts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        terms = lexicon_terms(self.table)
        words = terms.filter(F.col("role") == "word").select("term", F.col("polarity").cast("long").alias("polarity"))
        intens = terms.filter(F.col("role") == "intensifier").select("term", F.col("factor").cast("long").alias("factor"))
        negs = terms.filter(F.col("role") == "negator").select("term")
        return words, intens, negs


def lexicon_of(table: DataFrame) -> Lexicon | LexiconTable:
    """The lexicon in the faster form while it has few enough terms for it, else as a table to join."""
    few = lexicon_terms(table).limit(MAX_INLINE_TERMS + 1).count() <= MAX_INLINE_TERMS
    return Lexicon.from_table(table) if few else LexiconTable(table)


def _map_literal(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,int>")
    keys = sorted(d)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(int(d[k])) for k in keys]))


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text column; an empty array for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), F.lit(0))


def _member(tok: Column, terms) -> Column:
    """Set membership; Spark plans a literal list of this size as a hash-set lookup."""
    return tok.isin(*sorted(terms)) if terms else F.lit(False)


def hit_summary(text: Column, lexicon: Lexicon) -> Column:
    """Struct ``(hit_sum, hits)``: summed hit values (1e-4 units) and the number of hits.

    One left fold over the tokens carries what the next token needs from the
    two before it (the intensifier factor of the previous token and whether
    each of the two was a negator), so each token is looked at once.  Set
    membership is a hash lookup; the value maps are consulted only for
    lexicon terms.
    """
    words = _map_literal(lexicon.words)
    intens = _map_literal(lexicon.intensifiers)
    terms = {*lexicon.words, *lexicon.intensifiers, *lexicon.negators}
    no_factor = F.lit(None).cast("int")
    init = F.struct(
        no_factor.alias("f1"),
        F.lit(False).alias("n1"),
        F.lit(False).alias("n2"),
        F.lit(0).cast("long").alias("hit_sum"),
        F.lit(0).cast("long").alias("hits"),
    )

    def step(acc, tok):
        polarity = F.when(_member(tok, lexicon.words), F.try_element_at(words, tok))
        factor_here = F.when(_member(tok, lexicon.intensifiers), F.try_element_at(intens, tok))
        factor = acc["f1"]
        negated = F.when(factor.isNotNull(), acc["n2"]).otherwise(acc["n1"])
        raw = polarity.cast("long") * F.coalesce(factor.cast("long") * 10, F.lit(100).cast("long"))
        signed = F.when(negated, -(raw / 2).cast("long")).otherwise(raw)
        clamped = F.least(F.greatest(signed, F.lit(-HIT_UNIT).cast("long")), F.lit(HIT_UNIT).cast("long"))
        is_hit = polarity.isNotNull()
        known = F.struct(
            factor_here.alias("f1"),
            _member(tok, lexicon.negators).alias("n1"),
            acc["n1"].alias("n2"),
            (acc["hit_sum"] + F.when(is_hit, clamped).otherwise(F.lit(0).cast("long"))).alias("hit_sum"),
            (acc["hits"] + F.when(is_hit, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))).alias("hits"),
        )
        # Most tokens are in no list: they only end what the tokens before them had begun.
        begun = acc["n1"] | acc["n2"] | acc["f1"].isNotNull()
        ended = F.struct(no_factor.alias("f1"), F.lit(False).alias("n1"), acc["n1"].alias("n2"), acc["hit_sum"].alias("hit_sum"), acc["hits"].alias("hits"))
        return F.when(_member(tok, terms), known).when(begun, ended).otherwise(acc)

    def finish(acc):
        return F.struct(acc["hit_sum"].alias("hit_sum"), acc["hits"].alias("hits"))

    return F.aggregate(tokens(text), init, step, finish)


def hit_summary_by_join(df: DataFrame, lexicon: LexiconTable, key: str, text_col: str = "review_text", out: str = "__sentiment_hits") -> DataFrame:
    """Add the ``(hit_sum, hits)`` struct by exploding tokens and joining them with a large lexicon.

    ``key`` must identify rows uniquely; the per-row sums are joined back on it.
    The arithmetic is the same as :func:`hit_summary`, so both paths agree exactly.
    """
    words, intens, negs = lexicon.parts()
    toks = tokens(F.col(text_col))
    null_tok = F.lit(None).cast("string")
    shifted1 = F.concat(F.array(null_tok), toks)
    shifted2 = F.concat(F.array(null_tok, null_tok), toks)
    exploded = df.select(
        F.col(key).alias("__k"), F.explode(F.arrays_zip(toks.alias("t"), shifted1.alias("p1"), shifted2.alias("p2"))).alias("z")
    ).select("__k", F.col("z.t").alias("t"), F.col("z.p1").alias("p1"), F.col("z.p2").alias("p2"))
    hits = exploded.filter(F.col("t").isNotNull()).join(words, F.col("t") == words["term"]).drop("term")
    hits = hits.join(intens, F.col("p1") == intens["term"], "left").drop("term")
    n1 = negs.select(F.col("term").alias("n1"))
    n2 = negs.select(F.col("term").alias("n2"))
    hits = hits.join(n1, F.col("p1") == F.col("n1"), "left").join(n2, F.col("p2") == F.col("n2"), "left")
    factor = F.col("factor")
    negated = F.when(factor.isNotNull(), F.col("n2").isNotNull()).otherwise(F.col("n1").isNotNull())
    raw = F.col("polarity") * F.coalesce(factor * 10, F.lit(100).cast("long"))
    signed = F.when(negated, -(raw / 2).cast("long")).otherwise(raw)
    clamped = F.least(F.greatest(signed, F.lit(-HIT_UNIT).cast("long")), F.lit(HIT_UNIT).cast("long"))
    sums = hits.groupBy("__k").agg(F.sum(clamped).alias("hit_sum"), F.count(F.lit(1)).alias("hits"))
    joined = df.join(sums, df[key] == sums["__k"], "left").drop("__k")
    summary = F.struct(
        F.coalesce(F.col("hit_sum"), F.lit(0).cast("long")).alias("hit_sum"),
        F.coalesce(F.col("hits"), F.lit(0).cast("long")).alias("hits"),
    )
    return joined.withColumn(out, summary).drop("hit_sum", "hits")


def score_from_summary(hit_sum: Column, hits: Column) -> Column:
    """Mean hit value as a double; 0.0 with no hits."""
    return F.when(hits > 0, hit_sum.cast("double") / (hits.cast("double") * F.lit(float(HIT_UNIT)))).otherwise(
        F.lit(0.0)
    )


def label_from_summary(hit_sum: Column, hits: Column) -> Column:
    """``positive`` above 0.1, ``negative`` below -0.1, else ``neutral``; compared exactly in integers."""
    bound = hits * F.lit(HIT_UNIT // 10)
    return (
        F.when(hit_sum.isNull() | hits.isNull(), F.lit(None).cast("string"))
        .when(hit_sum > bound, F.lit(POSITIVE))
        .when(hit_sum < -bound, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def with_hit_summary(
    df: DataFrame,
    lexicon: "Lexicon | LexiconTable",
    text_col: str = "review_text",
    out: str = "__sentiment_hits",
    barrier: bool = False,
    key: str | None = None,
) -> DataFrame:
    """Add the ``(hit_sum, hits)`` struct as column ``out``.

    With ``barrier`` the fold runs inside a one-row generator: filters above
    cannot be pushed through a generator's output and projections do not merge
    across it, so the optimizer never copies the fold into a later filter.
    Without it the column is a plain projection, which is cheaper when nothing
    above filters on the result before a join or aggregation.  A
    :class:`LexiconTable` is scored by a join instead and needs a unique ``key``.
    """
    if isinstance(lexicon, LexiconTable):
        if key is None:
            raise ValueError("scoring with a lexicon table needs a unique row key column")
        return hit_summary_by_join(df, lexicon, key, text_col, out)
    summary = hit_summary(F.col(text_col), lexicon)
    if barrier:
        return df.select("*", F.inline(F.array(F.struct(summary.alias(out)))))
    return df.withColumn(out, summary)


def with_sentiment(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "review_text",
    when: Column | None = None,
    score_col: str = "sentiment_score",
    label_col: str = "sentiment_label",
    hits_col: str | None = None,
    barrier: bool = False,
    key: str | None = None,
) -> DataFrame:
    """Add score and label columns; rows failing ``when`` get NULLs.

    ``hits_col`` names an existing hit-summary column to label from, so the
    fold can be computed earlier in the plan (below a join, for instance).
    """
    tmp = "__sentiment_hits"
    if hits_col is None:
        df = with_hit_summary(df, lexicon, text_col, tmp, barrier, key)
        hits_col = tmp
    summary = F.col(hits_col) if when is None else F.when(when, F.col(hits_col))
    return (
        df.withColumn(tmp, summary)
        .withColumn(score_col, F.when(F.col(tmp).isNotNull(), score_from_summary(F.col(f"{tmp}.hit_sum"), F.col(f"{tmp}.hits"))))
        .withColumn(label_col, label_from_summary(F.col(f"{tmp}.hit_sum"), F.col(f"{tmp}.hits")))
        .drop(tmp)
    )
