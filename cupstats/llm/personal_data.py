"""Personal data in texts: four known kinds by pattern, further identifiers by context.

Emails, IP addresses, card numbers and phone numbers are found by their form.
They are the seeds of a bootstrapped extraction: the word before or after an
entity is a *lexical pattern*, and patterns and the identifier-like tokens they stand
next to form a graph.  Round by round a pattern scores by the share of its
neighbours that are known or likely identifiers, and a token by its patterns.
So ``<card number> of`` vouches for ``password=8c1e... of``, and ``password`` then
vouches for whatever follows it.  Long hexadecimal keys start as weak seeds: alone
they are left as they are, but a word that often stands before them vouches for all.
Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cupstats.llm.tables import stored

# Possessive quantifiers keep matching linear in the text and off the stack.
# The look-behinds only skip starts inside a run that its first character has
# already tried; \G allows a match right after another.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Tokens that may be identifiers of any other kind: letters and digits, or digits
    # in groups.  (A plain number that is no card or phone number is left alone.)
    "identifier": r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+",
}
IP_PARTS = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|\z)){4}\z"
IDENTIFIER_LENGTH, IDENTIFIER_DIGITS = 7, 3
KEY = r"\A[0-9A-Fa-f]{32,}\z"
KEY_SCORE = 0.3

CONTEXT = 40
ROUNDS = 8
ACCEPTED = 0.6


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    backwards = F.reverse(digits)

    def value(place: Column) -> Column:
        digit = F.substr(backwards, place, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def is_valid(kind: Column, match: Column) -> Column:
    """What each kind asks of a match beyond its form."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    return (F.when(kind == "ip", match.rlike(IP_PARTS))
            .when(kind == "card", F.when(n.between(14, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(10, 15))
            .when(kind == "identifier", (F.length(match) >= IDENTIFIER_LENGTH) & (n >= IDENTIFIER_DIGITS)
                  & match.rlike("[A-Za-z]|[0-9]-[0-9]"))
            .otherwise(True))


def find_entities(documents: DataFrame) -> DataFrame:
    """Every text's matches with their places and contexts, and one row per text without a kind.

    The pieces between matches give the places: a match starts after all pieces
    and matches before it.
    """
    text = F.coalesce("text", F.lit(""))
    needed = {k: text.contains("@" if k == "email" else "+") if k in ("email", "phone") else text.rlike("[0-9]")
              for k in PATTERNS}

    def parts(kind: str) -> Column:
        between = F.split(text, PATTERNS[kind], -1)
        found = F.arrays_zip(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("match"),
                             between.alias("before"), F.slice(between, 2, 2**31 - 1).alias("after"))
        return F.struct(F.lit(kind).alias("kind"), F.when(needed[kind], found).alias("found"))

    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").select(
        "row", "doc_id", F.explode(F.array(*map(parts, PATTERNS))).alias("part"))
    matches = texts.select("row", "doc_id", "part.kind", F.posexplode_outer("part.found").alias("nth", "m")).select(
        "row", "doc_id", "kind", "nth", "m.match", F.length("m.before").alias("gap"),
        F.right(F.col("m.before"), F.lit(CONTEXT)).alias("left"),
        F.left(F.col("m.after"), F.lit(CONTEXT)).alias("right"))
    # One row per text stays even if nothing is found.
    matches = matches.where("match is not null or kind = 'email' and coalesce(nth, 0) = 0")
    place = Window.partitionBy("row", "kind").orderBy("nth")
    stop = F.sum(F.col("gap") + F.length("match")).over(place)
    return (matches.repartition("row").withColumn("stop", stop)
            .withColumn("start", F.col("stop") - F.length("match"))
            .withColumn("valid", F.coalesce(F.col("match").isNotNull() & is_valid(F.col("kind"), F.col("match")), F.lit(False)))
            .select("row", "doc_id", F.when(F.col("valid"), F.col("kind")).alias("kind"), "start", "stop",
                    F.when(F.col("match").rlike(KEY), KEY_SCORE).otherwise(0.0).alias("alone"),
                    F.lower(F.regexp_extract("left", r"(\p{L}+)[^\p{L}]{0,8}\z", 1)).alias("left"),
                    F.lower(F.regexp_extract("right", r"\A[^\p{L}]{0,8}(\p{L}+)", 1)).alias("right")))


def score_identifiers(entities: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``row``, ``start`` and ``score`` of identifier-like tokens, from the pattern graph."""
    edges = stored(
        entities.where("kind is not null").select(
            "row", "start", "alone", (F.col("kind") != "identifier").alias("known"),
            F.explode(F.array(F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right"))).alias("pattern"))
        .where("length(pattern) > 1"), "pattern-graph")
    known = edges.where("known").select("row", "start", F.lit(1.0).alias("score")).distinct()
    scores = known.union(edges.where("not known and alone > 0").select("row", "start", "alone").distinct())
    for _ in range(rounds):
        patterns = (edges.join(scores, ["row", "start"], "left").groupBy("pattern")
                    .agg((F.sum(F.coalesce("score", F.lit(0.0))) / (F.count("*") + 2)).alias("trust")))
        found = (edges.where("not known").join(patterns, "pattern").groupBy("row", "start")
                 .agg((1 - (1 - F.first("alone")) * F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("score")))
        scores = stored(known.union(found), "identifier-scores")
    return scores


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted ``base`` and ``added`` spans of every whole text.

    A span is ``start`` and ``stop`` in characters (stop exclusive), ``rank`` (the
    place of its kind in ``PATTERNS``) and ``kind``.  ``base`` holds the four known
    kinds, each matched from the left without overlap; ``added`` holds tokens of
    kind ``identifier`` that context makes likely and no base span touches.  Null
    and empty texts have none.  Repeated rows are searched one by one; other
    columns are ignored.
    """
    entities = find_entities(documents)
    near = Window.partitionBy("row").orderBy("start", "stop")
    base = F.col("kind") != "identifier"
    earlier = near.rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.max(F.when(base, F.col("stop"))).over(earlier), F.lit(0))
    following = F.min(F.when(base, F.col("start"))).over(near.rowsBetween(1, Window.unboundedFollowing))
    free = (taken <= F.col("start")) & F.coalesce(following >= F.col("stop"), F.lit(True))
    entities = stored(entities.withColumn("free", free).withColumn(
        "kind", F.when(base | F.col("free"), F.col("kind"))).drop("free"), "entities")
    likely = score_identifiers(entities).where(F.col("score") >= ACCEPTED).select("row", "start", F.lit(True).alias("likely"))
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "stop", "kind")
    return (entities.join(likely, ["row", "start"], "left").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.sort_array(F.collect_list(F.when(base, span))).alias("base"),
        F.sort_array(F.collect_list(F.when(~base & F.col("likely"), span))).alias("added")).drop("row"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, as in ``<email>``.

    Spans that overlap are replaced together, under the name of the first.  All
    other columns stay as they are.  ``doc_id`` is expected to name one text.
    """
    spans = F.array_sort(F.concat("base", "added"))
    merged = F.aggregate(
        spans, F.filter(spans, lambda s: F.lit(False)),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1).stop > s.start),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1).start.alias("start"), F.element_at(done, -1)["rank"].alias("rank"),
                F.greatest(F.element_at(done, -1).stop, s.stop).alias("stop"),
                F.element_at(done, -1).kind.alias("kind")))))
        .otherwise(F.concat(done, F.array(s))))
    # Names that no column of the documents has.
    masked_id, masked_spans = (name + "_" * max(map(len, documents.columns)) for name in ("id", "spans"))
    found = (find_personal_data(documents).where("size(base) + size(added) > 0")
             .select(F.col("doc_id").alias(masked_id), merged.alias(masked_spans)).dropDuplicates([masked_id]))

    def before(spot: Column, place: Column) -> Column:
        start = F.when(place == 0, 0).otherwise(F.get(masked_spans, place - 1).stop)
        return F.concat(F.substr("text", start + 1, spot.start - start), F.lit("<"), spot.kind, F.lit(">"))

    masked = F.concat(F.array_join(F.transform(masked_spans, before), ""),
                      F.substr("text", F.element_at(masked_spans, -1).stop + 1))
    return documents.join(found, documents.doc_id == found[masked_id], "left").select(
        *[F.when(F.col(masked_spans).isNotNull(), masked).otherwise(documents.text).alias("text")
          if c == "text" else documents[c] for c in documents.columns])
