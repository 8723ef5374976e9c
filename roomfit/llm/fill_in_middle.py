"""Turn texts into fill-in-the-middle training examples.

A text is cut into a prefix, a middle and a suffix at borders between units (a
word of Latin letters, or any other single character), and written with the
middle at the end, so that a model learns to fill a gap from both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomfit.llm.boundary_set import SPAN, BoundarySet
from roomfit.llm.rows import fresh_name
from roomfit.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def unit_boundaries(data: np.ndarray) -> BoundarySet:
    """The byte offsets of UTF-8 text at which units begin, and its end."""
    found = BoundarySet()
    for low in range(0, len(data) + 1, SPAN):
        part = data[low : low + SPAN]
        begins = (part & 0xC0) != 0x80
        letter = _LETTER[data[max(low - 1, 0) : low + SPAN]]
        inside_word = letter[1:] & letter[:-1]
        begins[len(begins) - len(inside_word) :] &= ~inside_word
        found.add_container(np.append(begins, True) if len(part) < SPAN else begins)
    return found


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of units, and the byte offsets of two borders that the draws choose among all borders."""
    draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
    found = np.zeros((3, len(texts)), np.int64)
    for part in text_slices(texts):
        for i, (start, end) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()), part.first_row):
            borders = unit_boundaries(part.data[start:end])
            low, high = np.sort(draws[:, i] % len(borders)).tolist()
            found[:, i] = len(borders) - 1, borders.select(low), borders.select(high)
    return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["units", "first_cut", "second_cut"])


def fill_in_middle(documents: DataFrame, seed: int = 1, changed_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Add the training example of each row of (doc_id, text).

    The new columns replace columns of the same names: ``units``, ``form``,
    ``prefix_chars``, ``middle_chars`` (code points; null if plain) and
    ``output``.  Form ``psm`` writes prefix, suffix, middle; ``spm`` writes the
    suffix first; ``plain`` leaves the text as it is.  Plain are texts that are
    empty or contain a marker, and all but ``changed_percent`` of the rest; of
    the others ``suffix_first_percent`` are spm.  All choices come from a hash
    of ``seed`` and doc_id, so repeated rows get equal examples.  A null text
    counts as empty, a null doc_id as an empty one; an empty table gives an
    empty one.
    """
    drawn, cut, before, between, after = [fresh_name(documents, x) for x in ("draws", "cuts", "prefix", "middle", "suffix")]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    first, second = F.col(f"{cut}.first_cut").cast("int"), F.col(f"{cut}.second_cut").cast("int")

    def part(start: Column, end: Column) -> Column:
        return F.substring(text.cast("binary"), start + 1, end - start).cast("string")

    rows = documents.withColumn(drawn, draws)
    cuts = F.arrow_udf(_cuts, "units long, first_cut long, second_cut long")
    rows = rows.withColumn(cut, cuts(text, F.get(drawn, F.lit(0)), F.get(drawn, F.lit(1))))
    rows = rows.withColumns({before: part(F.lit(0), first), between: part(first, second), after: part(second, F.octet_length(text))})
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (F.get(drawn, F.lit(2)) % 100 >= changed_percent)
    form = F.when(plain, "plain").when(F.get(drawn, F.lit(3)) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.withColumns({"form": form, "units": F.col(f"{cut}.units")})
    prefix, suffix, middle = F.concat(F.lit(PREFIX), before), F.concat(F.lit(SUFFIX), after), F.concat(F.lit(MIDDLE), between)
    changed = F.col("form") != "plain"
    return rows.withColumns(
        {
            "prefix_chars": F.when(changed, F.length(before).cast("long")),
            "middle_chars": F.when(changed, F.length(between).cast("long")),
            "output": F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(changed, F.concat(suffix, prefix, middle)).otherwise(text),
        }
    ).drop(drawn, cut, before, between, after)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    middle = F.substring_index(output, MIDDLE, -1)
    ends = F.substring_index(output, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substring_index(ends, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(ends, SUFFIX, -1))
    spm = F.concat(F.substring_index(ends, PREFIX, -1), middle, F.substring_index(F.substring_index(ends, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def example_digests(documents: DataFrame) -> DataFrame:
    """Per document: its units, form and cuts, and the SHA-256 of its example and of the text restored from that."""
    made = fill_in_middle(documents.select("doc_id", "text"))
    restored = restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
