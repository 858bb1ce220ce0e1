"""Remove runs of lines that a corpus repeats, with built-in functions only.

A text is cut after each line where a rolling hash over the line hashes has a local minimum. Such a
cut depends only on the lines around it, so the inside of a long passage falls into the same chunks
wherever it stands. Its edges don't, nor does a passage of a few lines, so pairs of successive
lines and long lines are hashed as well. Chunks with equal digests are compared byte for byte, and all
but the first are removed. The same is then done for the pairs and lines outside the removed chunks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from geoherald.llm.frames import join_by_id, let, store, unnest_columns, nest_columns
from geoherald.operators.skew import look_up

_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 31) - 1


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """For each line, a polynomial in the hashes of the ``window`` lines that end with it."""

    def ending_at(_: Column, line: Column) -> Column:
        total = lit(0).cast("long")
        for back in reversed(range(window)):
            total = (
                total * _HASH_BASE
                + pmod(coalesce(get(line_hashes, line - back), lit(0)), _HASH_MODULUS)
            ) % _HASH_MODULUS
        return total

    return transform(line_hashes, ending_at)


def _chunk_ends(rolling: Column, reach: int) -> Column:
    """The number of lines up to the end of each chunk."""
    lines = size(rolling)

    def is_cut(end: Column) -> Column:
        around = F.slice(rolling, end - reach, 2 * reach + 1)
        is_minimum = array_position(around, array_min(around)) == reach + 1
        return when((end > reach) & (end < lines - reach), is_minimum).otherwise(
            end == lines
        )

    return F.filter(sequence(lit(1), lines), is_cut)


def _text_version_hash() -> Column:
    return xxhash64("text").alias("version")


def _line_numbers(lines: Column) -> Column:
    return sequence(lit(0), size(lines) - 1)


def _split_documents(docs: DataFrame, cut: Callable[[Column], Column]) -> DataFrame:
    """A row for each piece that ``cut`` makes of a text's lines. The text is hashed first, so no piece carries it."""
    texts = docs.select("doc_id", "text", _text_version_hash()).dropna(
        subset=["doc_id", "text"]
    )
    return texts.select("doc_id", inline(let(split("text", "\n"), cut)), "version")


def extract_line_chunks(docs: DataFrame, window: int = 2, reach: int = 1) -> DataFrame:
    """``doc_id``, ``first_line`` (from 0), ``n_lines`` and ``digest`` of each chunk with two lines that have text.

    ``version``, a hash of the whole text, tells apart different texts that have the same id.

    The hash rolls over ``window`` lines, and a cut needs the least hash within ``reach`` lines on
    both sides. So chunks have more than ``reach`` lines, and ``2 * reach + 1`` on average.
    """
    if min(window, reach) < 1:
        raise ValueError("window and reach must be positive.")

    def chunks(lines: Column, hashes: Column, ends: Column) -> Column:
        def chunk(end: Column, number: Column) -> Column:
            first = coalesce(get(ends, number - 1), lit(0))
            own_lines = F.slice(lines, first + 1, end - first)
            return struct(
                first.alias("first_line"),
                (end - first).alias("n_lines"),
                xxhash64(F.slice(hashes, first + 1, end - first)).alias("digest"),
                size(F.filter(own_lines, lambda line: line.rlike(r"\S"))).alias(
                    "filled"
                ),
            )

        return transform(ends, chunk)

    def cut(lines: Column, hashes: Column) -> Column:
        ends = let(
            _rolling_hashes(hashes, window), lambda rolling: _chunk_ends(rolling, reach)
        )
        return let(ends, lambda known: chunks(lines, hashes, known))

    def hash_and_cut(lines: Column) -> Column:
        return let(
            transform(lines, lambda line: xxhash64(line)),
            lambda hashes: cut(lines, hashes),
        )

    return _split_documents(docs, hash_and_cut).filter("filled > 1").drop("filled")


def extract_short_passages(docs: DataFrame, lone_line_words: int = 50) -> DataFrame:
    """As :func:`line_chunks`, each pair of successive lines with text, and each line of over ``lone_line_words`` words.

    A pair includes any blank lines between its two. Pairs overlap, so they cover a longer passage
    from its first line with text to its last, whatever stands around it.
    """
    long_line = rf"^\s*+(?:\S++\s++){{{lone_line_words}}}\S"

    def passages(lines: Column, with_text: Column) -> Column:
        def passage(first: Column, last: Column) -> Column:
            count = last - first + 1
            # Unlike a chunk's digest, or every chunk of two lines would be suspected of repeating its own pair.
            digest = xxhash64(F.slice(lines, first + 1, count))
            return struct(
                first.alias("first_line"),
                count.alias("n_lines"),
                digest.alias("digest"),
            )

        pairs = transform(
            F.slice(with_text, 2, size(with_text)),
            lambda last, at: passage(with_text[at], last),
        )
        long_lines = F.filter(with_text, lambda line: lines[line].rlike(long_line))
        return concat(pairs, transform(long_lines, lambda line: passage(line, line)))

    def cut(lines: Column) -> Column:
        with_text = F.filter(
            _line_numbers(lines), lambda line: lines[line].rlike(r"\S")
        )
        return let(with_text, lambda known: passages(lines, known))

    return _split_documents(docs, cut)


def _find_duplicate_candidates(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``place`` and ``bytes`` of the pieces that share their digest. Only digests are grouped to find them."""
    pieces = store(
        pieces.selectExpr(
            "digest", "struct(doc_id, first_line, n_lines, version, is_chunk) AS place"
        )
    )
    shared = pieces.groupBy("digest").count().filter("count > 1").select("digest")
    suspects = look_up(pieces, store(shared), "digest").groupBy("place.doc_id")
    suspects = store(
        suspects.agg(expr("collect_set(struct(digest, place)) AS suspects"))
    )
    return store(
        join_by_id(docs.select("doc_id", "text"), suspects)
        .select(split("text", "\n").alias("lines"), _text_version_hash(), "suspects")
        .selectExpr("lines", "version", "inline(suspects)")
        .filter("place.version = version")
        .select(
            "place",
            array_join(
                expr("slice(lines, place.first_line + 1, place.n_lines)"), "\n"
            ).alias("bytes"),
        )
    )


def _confirm_duplicates(suspects: DataFrame, open_suspects: DataFrame) -> DataFrame:
    originals = store(suspects.groupBy("bytes").agg(F.min("place").alias("original")))
    in_other_text = expr(
        "place.doc_id != original.doc_id OR place.version != original.version"
    )
    further_down = expr("place.first_line >= original.first_line + original.n_lines")
    compared = look_up(open_suspects, originals, "bytes", skewed_like=suspects)
    return (
        compared.filter(in_other_text | further_down).select("place.*").drop("is_chunk")
    )


def find_duplicate_chunks(
    docs: DataFrame, chunks: DataFrame, passages: DataFrame | None = None
) -> DataFrame:
    """Those :func:`line_chunks` whose bytes equal those of an earlier one, by ``doc_id`` and then by line.

    Then likewise those :func:`short_passages` that don't lie inside such a chunk. A piece that
    overlaps its first occurrence is no repeat.
    """
    passages = chunks.limit(0) if passages is None else passages
    suspects = _find_duplicate_candidates(
        docs,
        chunks.selectExpr("*", "true AS is_chunk").union(
            passages.selectExpr("*", "false")
        ),
    )
    chunks = suspects.filter("place.is_chunk")
    passages = suspects.filter("NOT place.is_chunk")
    repeats = store(_confirm_duplicates(chunks, chunks))

    gone = repeats.selectExpr(
        "*", "explode(sequence(first_line, first_line + n_lines - 1)) AS line"
    )
    starts_inside = expr(
        "place.doc_id = doc_id AND place.version = version AND place.first_line = line"
    )
    ends_inside = expr("place.first_line + place.n_lines <= first_line + n_lines")
    left_over = passages.join(
        gone.hint("shuffle_hash"), starts_inside & ends_inside, "left_anti"
    )
    return repeats.union(_confirm_duplicates(passages, left_over))


def remove_duplicate_chunks(
    docs: DataFrame, window: int = 2, reach: int = 1, lone_line_words: int = 50
) -> DataFrame:
    """``docs`` without the :func:`repeated_chunks` in ``text``, and with the count of ``removed_lines``.

    Lines end at ``\\n``. A run of lines that ``docs`` repeats goes from its first line with text to its
    last, if it has two such lines or over ``lone_line_words`` words. The first occurrence stays, in the
    corpus as within one text, and so do shorter lone lines, whatever blank lines are around them.
    A text that loses every line becomes empty.

    Texts of any length are cut whole. Null and empty ones, and rows without ``doc_id``, pass
    unchanged. Repeated rows are one document, not copies of each other, and all stay; different
    texts under one id are cut each on its own. Other columns pass through, except that a column
    ``removed_lines`` is overwritten. An empty table gives no rows.
    """
    repeats = find_duplicate_chunks(
        docs,
        extract_line_chunks(docs, window, reach),
        extract_short_passages(docs, lone_line_words),
    )
    gaps = expr(
        "collect_set(struct(first_line AS start, first_line + n_lines AS end, version)) AS gaps"
    )
    rows = join_by_id(
        nest_columns(docs, "doc_id", _text_version_hash()),
        store(repeats.groupBy("doc_id").agg(gaps)),
        "left",
    )
    rows = rows.withColumn("gaps", expr("filter(gaps, gap -> gap.version = version)"))
    # Gaps overlap, so they are turned into a set of line numbers.
    gone = expr(
        "array_distinct(flatten(transform(gaps, gap -> sequence(gap.start, gap.end - 1))))"
    )

    def between_gaps(lines: Column) -> Column:
        return transform(
            array_except(_line_numbers(lines), "gone"), lambda line: lines[line]
        )

    shortened = array_join(let(split("row.text", "\n"), between_gaps), "\n")
    text = when(col("gone").isNull(), col("row.text")).otherwise(shortened)
    removed = expr("bigint(coalesce(array_size(gone), 0))")
    return unnest_columns(
        rows.withColumn("gone", gone), text=text, removed_lines=removed
    )
