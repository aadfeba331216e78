"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to
the end, so that a model learns to write what belongs between two given parts.

A text is cut between characters, at places that a hash of the document's id picks.
Where the n-th character ends is found eight bytes at a time: the UTF-8 bytes of a whole
Arrow batch are read as 64-bit words, a few operations per word mark the bytes that end
a character, a population count gives the characters per word, a search in their running
sum finds the word, and one multiplication and subtraction find the byte inside it.

Texts without characters, texts that hold one of the three signs, and a share of all
others stay as they are.  A null text counts as empty and a null id as an empty one.
Repeated ids are cut at the same hashes.  An empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.llm.words import text_pieces

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many stay plain, and of 100 others, how many start with the suffix.
PLAIN_SHARE = 10
SUFFIX_FIRST_SHARE = 20

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


class CharacterEnds:
    """The places where characters end in UTF-8 ``data``, for many lookups at once."""

    def __init__(self, data: np.ndarray):
        # At least one zero byte follows the data, so its last character ends, too.
        words = np.zeros(len(data) // 8 + 1, "<u8")
        words.view(np.uint8)[: len(data)] = data
        inner = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & _ONES  # bytes 10xxxxxx go on with a character
        next_inner = inner >> np.uint64(8)
        next_inner[:-1] |= inner[1:] << np.uint64(56)
        self.marks = next_inner ^ _ONES
        self.through = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def count_before(self, byte: np.ndarray) -> np.ndarray:
        """How many characters end before each of these bytes."""
        word, place = byte >> 3, (byte & 7).astype(np.uint64)
        later = self.marks[word] >> (place * np.uint64(8))
        return self.through[word] - np.bitwise_count(later)

    def byte_after(self, count: np.ndarray) -> np.ndarray:
        """The byte behind the first ``count`` characters."""
        word = np.searchsorted(self.through, count)
        left = (count - self.through[word] + np.bitwise_count(self.marks[word])).astype(np.uint64)
        # Each byte of the product counts the ends up to itself.  The high bit survives the
        # subtraction in the bytes that have reached the count.
        reached = ((self.marks[word] * _ONES | _HIGH) - left * _ONES) & _HIGH
        return np.where(count == 0, 0, word * 8 + 9 - np.bitwise_count(reached))


_CUT_FIELDS = ["n", "first", "second", "first_byte", "second_byte"]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in _CUT_FIELDS]))
def _cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Two cuts per text, in characters and in bytes, picked by two hashes."""
    hashes = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
    found = [np.zeros((5, 0), np.int64)]
    for row, end, data, offsets in text_pieces(texts):
        ends = CharacterEnds(data)
        before = ends.count_before(offsets)
        n = np.diff(before)
        cuts = np.sort(hashes[:, row:end] % (n + 1), axis=0)
        found.append(np.stack([n, *cuts, *(ends.byte_after(before[:-1] + cut) - offsets[:-1] for cut in cuts)]))
    columns = [pa.array(column) for column in np.concatenate(found, axis=1)]
    return pa.StructArray.from_arrays(columns, names=_CUT_FIELDS)


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 1,
    plain_share: int = PLAIN_SHARE,
    suffix_first_share: int = SUFFIX_FIRST_SHARE,
) -> DataFrame:
    """Per row its id, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.

    The form is ``plain`` (the text itself), ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix, prefix, middle), each part behind its sign; the two lengths are null where
    the form is plain.  The same ``seed`` cuts the same ids alike.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), digest.alias("digest"))

    def drawn(number: int) -> Column:
        return F.conv(F.substring("digest", 8 * number + 1, 8), 16, 10).cast("long")

    signs = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | signs | (drawn(2) % 100 >= 100 - plain_share)
    form = F.when(plain, "plain").when(drawn(3) % 100 < suffix_first_share, "spm").otherwise("psm")
    cut = rows.select("id", "text", form.alias("form"), _cut("text", drawn(0), drawn(1)).alias("cut"))

    def part(start: Column, end: Column | None = None) -> Column:
        length = F.length(data) if end is None else end - start
        return F.substring(data, (start + 1).cast("int"), length.cast("int")).cast("string")

    data, first, second = F.col("text").cast("binary"), F.col("cut.first_byte"), F.col("cut.second_byte")
    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), first))
    middle = F.concat(F.lit(MIDDLE), part(first, second))
    suffix = F.concat(F.lit(SUFFIX), part(second))
    moved = F.col("form") != "plain"
    output = F.when(~moved, F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    return cut.select(
        F.col("id").alias(id_column),
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from.  A text with signs of its
    own stays plain, so in the other forms each sign stands only where it was put."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(n)) for n in (1, 2, 3))
    order = F.when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
    return F.when(form == "plain", output).otherwise(order)


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in fill-in-the-middle form, as digests of the output and of the text
    rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
