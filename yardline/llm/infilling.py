"""Fill-in-the-middle training texts.

A text is cut into units (runs of letters, and single other characters). Two
cuts make a prefix, a middle and a suffix, which are put together with markers
so that a model learns to write the middle last. The work is done on whole
Arrow batches: the units of all texts lie in one array, each with the index of
its text, and the pieces are lists of the units with the same role.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts are worked on in slices of about so many bytes, as each unit takes some 40 bytes of memory.
SLICE_BYTES = 1 << 20

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

RESULT = pa.struct([
    ("output", pa.string()), ("form", pa.string()), ("n_units", pa.int64()),
    ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
])


def text_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, as lists that share the texts' own bytes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = (data or pa.py_buffer(b"")).slice(bounds[0], bounds[-1] - bounds[0])
    bounds = bounds - bounds[0]
    letters = np.frombuffer(data, dtype=np.uint8)
    is_letter = LETTERS[letters]
    starts = (letters & 0xC0) != 0x80  # not inside a character
    starts[1:] &= ~(is_letter[1:] & is_letter[:-1])
    starts[bounds[:-1][bounds[:-1] < bounds[-1]]] = True
    at = np.flatnonzero(starts).astype(np.int32)
    units = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.append(at, bounds[-1]).astype(np.int32)), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds).astype(np.int32)), units)


def _infill(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, suffix_first_percent: int) -> pa.StructArray:
    """Cut and reorder a slice of non-null texts; see ``fill_in_middle``."""
    lists = text_units(texts)
    counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
    cuts = np.sort(np.stack([draws[0] % (counts + 1), draws[1] % (counts + 1)]), axis=0)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinals = np.arange(len(units)) - (np.cumsum(counts) - counts)[parents]
    role = (ordinals >= cuts[0][parents]).astype(np.int8) + (ordinals >= cuts[1][parents])

    def piece(wanted: int) -> pa.Array:
        chosen = role == wanted
        sizes = np.bincount(parents[chosen], minlength=len(texts))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, pa.array(chosen))), "")

    prefix, middle, suffix = piece(0), piece(1), piece(2)
    marked = pc.or_(pc.or_(pc.match_substring(texts, PREFIX), pc.match_substring(texts, SUFFIX)), pc.match_substring(texts, MIDDLE))
    plain = pc.or_(marked, pa.array((counts == 0) | (draws[2] % 100 >= 100 - plain_percent)))
    suffix_first = pa.array(draws[3] % 100 < suffix_first_percent)
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    prefix_first = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    suffix_ahead = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    output = pc.if_else(plain, texts, pc.if_else(suffix_first, suffix_ahead, prefix_first))
    lengths = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(p).cast(pa.int64())) for p in (prefix, middle)]
    return pa.StructArray.from_arrays([output, form, pa.array(counts), *lengths], fields=list(RESULT))


def _slices(texts: pa.Array) -> list[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` each; a longer text has one of its own."""
    part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text, ...) with a struct column ``infilling``.

    It holds ``output`` (the training text), ``form``, ``n_units``,
    ``prefix_chars`` and ``middle_chars``. Forms: ``psm`` has the prefix first,
    ``spm`` the suffix first, and ``plain`` is the text itself, with null
    lengths. ``plain_percent`` of the texts stay plain, and so do empty texts and
    those that hold a marker already, so every output can be turned back.

    Cuts and form depend on ``seed`` and doc_id alone: equal rows get equal
    results, and rows with a null doc_id share one draw. A null text counts as
    empty. A column named ``infilling`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf("output string, form string, n_units long, prefix_chars long, middle_chars long")
    def infill(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        numbers = [x.to_numpy() for x in (a, b, c, d)]
        parts = [
            _infill(texts.slice(start, end - start), [x[start:end] for x in numbers], plain_percent, suffix_first_percent)
            for start, end in _slices(texts)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    return docs.withColumn("infilling", infill(F.coalesce("text", F.lit("")), *draws))


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # nothing, then the three pieces in order
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's infilling text and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "infilling.*")
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
