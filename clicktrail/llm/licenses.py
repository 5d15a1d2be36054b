"""Exact and fuzzy matching of licence names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram in a text is hashed and joined with the template n-grams. A match votes for a *diagonal*: its
position in the text minus its position in the template, which is where the template would start. An exact copy
puts all its votes on one diagonal. Insertions and deletions shift later votes to a nearby one, so nearby diagonals
are merged into a candidate span. Candidates with enough votes are verified by word-level edit distance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm.frames import TEXT_KEY, join_lookup, named, text_key
from clicktrail.llm.license_texts import TEMPLATES, LicenseTemplate
from clicktrail.sources.files import materialize

# After lowercasing A-Z, a word is a sequence of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Templates are broadcast, so cap their total size. The limit is far above what all common notices need.
MAX_TEMPLATE_CHARS = 100_000

# To compute word-level edit distance, each template word is encoded as one character, starting at this code point.
_FIRST_LETTER = 0x100


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    edit_percent: int = 20,
) -> DataFrame:
    """Add ``n_words`` and licence ``spans`` for each full text, replacing existing columns with those names.

    Each span has a zero-based ``first_word``, ``n_words``, the template's ``label`` and ``base``, and a ``score``:
    one minus the fraction of edited words. Spans are sorted by position and may overlap. Fuzzy templates allow up
    to ``edit_percent`` of their words to be substituted, inserted or deleted. A null text has no words.
    """
    if (
        not 0
        < sum(len(template.wording) for template in templates)
        <= MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"Give between 1 and {MAX_TEMPLATE_CHARS} characters of templates per scan"
        )
    templates_df = _build_template_table(
        docs.sparkSession, templates, ngram_size, edit_percent
    )
    ngram_sizes, max_template_words = templates_df.agg(
        F.collect_set("width"), F.max(F.size("wording"))
    ).first()
    diagonals = materialize(
        _collect_diagonal_votes(docs, text, templates_df, sorted(ngram_sizes))
    )
    spans = _verify_spans(
        _merge_diagonals(diagonals.join(F.broadcast(templates_df), "template")),
        templates_df,
        max_template_words,
    )
    scan_results = (
        diagonals.select(*TEXT_KEY, "n_words")
        .unionByName(spans, allowMissingColumns=True)
        .groupBy(*TEXT_KEY)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_list("span")).alias("spans"),
        )
    )
    return join_lookup(
        docs, text_key(text), materialize(scan_results), "n_words", "spans"
    )


def _tokenize(text: Column | str) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), UPPER_CASE, UPPER_CASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _projection_barrier(fields: Column) -> Column:
    """Expand a struct and force its evaluation here. Spark may inline a plain projection into a later loop or step."""
    return F.inline(F.array(fields))


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    edit_percent: int,
) -> DataFrame:
    """Return one row per template, with its n-gram size in ``width`` and its maximum edit distance in ``edits``."""
    rows = [
        F.struct(
            F.lit(template_id),
            F.lit(t.label),
            F.lit(t.base),
            F.lit(t.wording),
            F.lit(t.key or ""),
        )
        for template_id, t in enumerate(templates)
    ]
    templates_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    templates_df = templates_df.toDF("template", "label", "base", "wording", "key")
    word_count = F.size("wording")
    max_edits = (
        F.when(F.size("key") > 0, F.floor(word_count * edit_percent / 100))
        .otherwise(0)
        .cast("int")
    )
    return (
        templates_df.withColumns(
            {"wording": _tokenize("wording"), "key": _tokenize("key")}
        )
        .filter(word_count > 0)
        .withColumns(
            {"width": F.least(word_count, F.lit(ngram_size)), "edits": max_edits}
        )
    )


def _collect_diagonal_votes(
    docs: DataFrame, text: str, templates_df: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Collect the matched template positions (``places``) and context words per text, template and diagonal.

    Each text also gets one row with a null template, which preserves its ``n_words``.
    """
    position, max_n = F.col("at"), max(ngram_sizes)
    ngram_words = [
        F.coalesce(F.get("words", position + offset), F.lit(""))
        for offset in range(max_n)
    ]
    ngram_hashes = [F.xxhash64(*ngram_words[:n]) for n in ngram_sizes]
    template_positions = templates_df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("wording") - F.col("width")))
    )
    # Hashing an array gives the same result as passing its elements as separate arguments.
    template_hash = F.xxhash64(F.slice("wording", F.col("place") + 1, F.col("width")))
    template_ngrams = template_positions.select(
        "template", "place", template_hash.alias("gram")
    )
    texts = docs.select(
        _projection_barrier(
            F.struct(*named(text_key(text)), _tokenize(text).alias("words"))
        )
    )
    is_match = F.col("template").isNotNull()
    start = F.greatest(position - max_n, F.lit(0))
    context = F.when(
        is_match,
        F.struct(
            start.alias("first"), F.slice("words", start + 1, 3 * max_n).alias("words")
        ),
    )
    match_fields = F.struct(
        F.size("words").alias("n_words"),
        (position - F.col("place")).alias("diagonal"),
        context.alias("around"),
    )
    return (
        texts.select("*", F.posexplode_outer("words").alias("at", "word"))
        .withColumn("gram", F.explode(F.array(*ngram_hashes)))
        .join(F.broadcast(template_ngrams), "gram", "left")
        .filter(is_match | (F.coalesce(position, F.lit(0)) == 0))
        .select(*TEXT_KEY, "template", "place", _projection_barrier(match_fields))
        .groupBy(*TEXT_KEY, "n_words", "template", "diagonal")
        .agg(
            F.collect_set("place").alias("places"),
            F.collect_set("around").alias("around"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals within the maximum edit distance of each other, and keep the spans with enough votes to match."""
    window = Window.partitionBy(*TEXT_KEY, "template").orderBy("diagonal")
    is_new_span = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > F.col("edits"), F.lit(True)
    )
    spans = (
        diagonals.withColumn("is_apart", is_new_span)
        .withColumn("number", F.count_if("is_apart").over(window))
        .groupBy(
            *TEXT_KEY,
            "template",
            "number",
            "n_words",
            "width",
            "edits",
            F.size("wording").alias("size"),
        )
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias(
                "votes"
            ),
            F.max_by("diagonal", F.struct(F.size("places"), "diagonal")).alias(
                "strongest"
            ),
            F.min_by(
                "diagonal",
                F.struct(F.array_min("places"), -F.size("places"), "diagonal"),
            ).alias("opening"),
            F.max_by(
                "diagonal",
                F.struct(F.array_max("places"), F.size("places"), "diagonal"),
            ).alias("closing"),
            F.flatten(F.collect_list("around")).alias("around"),
        )
    )
    size = F.col("size")
    max_edits = F.col("edits")
    best_diagonal = F.col("strongest")
    # A single edit invalidates at most `width` n-grams.
    has_enough_votes = F.col("votes") >= size + 1 - F.col("width") * (max_edits + 1)
    start = F.greatest(
        F.least("opening", best_diagonal + max_edits),
        best_diagonal - max_edits,
        F.lit(0),
    )
    end = F.least(
        F.greatest("closing", best_diagonal - max_edits) + size,
        best_diagonal + max_edits + size,
        "n_words",
    )
    return spans.filter(has_enough_votes).select(
        *TEXT_KEY, "template", "around", start.alias("first"), end.alias("end")
    )


def _verify_spans(
    spans: DataFrame, templates_df: DataFrame, max_template_words: int
) -> DataFrame:
    """Verify each span against its template. Words outside every match's context are unknown and count as edits."""
    alphabet = F.split(
        F.lit(
            "".join(
                map(chr, range(_FIRST_LETTER, _FIRST_LETTER + max_template_words + 1))
            )
        ),
        "",
    )

    def encode_words(words: Column | str) -> Column:
        positions = F.transform(
            words, lambda word: F.coalesce(F.array_position("wording", word), F.lit(0))
        )
        return F.array_join(
            F.transform(
                positions, lambda position: F.get(alphabet, position.cast("int"))
            ),
            "",
        )

    def index_words(context: Column) -> Column:
        return F.transform(
            context["words"],
            lambda word, offset: F.struct(context["first"] + offset, word),
        )

    words_by_position = F.map_from_entries(
        F.array_distinct(F.flatten(F.transform("around", index_words)))
    )
    length = F.col("end") - F.col("first")
    score = 1 - F.col("distance") / F.greatest(length, F.size("wording"))
    span = F.struct(
        F.col("first").alias("first_word"),
        length.alias("n_words"),
        "label",
        "base",
        score.alias("score"),
    )
    words = F.transform(
        F.sequence("first", F.col("end") - 1), lambda position: F.col("seen")[position]
    )
    return (
        spans.join(F.broadcast(templates_df), "template")
        .select("*", _projection_barrier(F.struct(words_by_position.alias("seen"))))
        .withColumn("spelled", encode_words(words))
        .withColumn("distance", F.levenshtein("spelled", encode_words("wording")))
        .filter(
            (F.col("distance") <= F.col("edits"))
            & F.col("spelled").contains(encode_words("key"))
        )
        .select(*TEXT_KEY, span.alias("span"))
    )
