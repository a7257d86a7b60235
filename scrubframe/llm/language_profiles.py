"""Language identification by rank-order profiles.

Each language has a profile: its most frequent letter n-grams, in order
(Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994). A document's
own most frequent n-grams are compared with every profile by how far each is out of
place there; the language with the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SIZE = 400
MAX_LANGUAGES = 5_000
UNDETERMINED = "und"
FLUSH = 1 << 21
_BITS = np.int64(21)
#: Stands for what lies between words; no letter has this code, and it counts in an n-gram like any letter.
SPACE = 1

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter; filled once in each worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter n-grams of a text, one to three characters long, and their counts.

    Letters are lower-cased; whatever lies between words counts as one space.
    An n-gram is a number made of its code points.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.int64)
    codes = np.where(_is_letter()[codes], codes, SPACE)
    codes = np.concatenate(([SPACE], codes, [SPACE]))
    codes = codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]
    codes = np.concatenate((codes, [SPACE]))
    if len(codes) < 4:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    three, n = np.unique(codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:], return_counts=True)
    two, at = np.unique(three >> _BITS, return_inverse=True)
    m = np.bincount(at, n).astype(np.int64)
    one, at = np.unique(two >> _BITS, return_inverse=True)
    k = np.bincount(at, m).astype(np.int64)
    grams, counts = np.concatenate((one, two, three)), np.concatenate((k, m, n))
    real = grams != SPACE
    return grams[real], counts[real]


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang, gram, place`` (from 0) of the ``size`` most frequent n-grams of each language.

    ``labelled`` has ``text, lang``; rows without either are left out. All rows
    are counted. Equally frequent n-grams are ordered by their code points.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list, list]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, (grams, counts) in held.items():
                g, c = _merged(grams, counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(g), pa.string()), pa.array(g), pa.array(c)], ["lang", "gram", "n"])

        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                g, c = ngrams(text.as_py())
                own = held.setdefault(lang, ([], []))
                own[0].append(g)
                own[1].append(c)
                size += len(g)
                if size > FLUSH:
                    held = {k: ([g], [c]) for k, v in held.items() for g, c in [_merged(*v)]}
                    size = sum(len(v[0][0]) for v in held.values())
                    if size > FLUSH // 2:
                        yield from flush()
                        held, size = {}, 0
        yield from flush()

    rows = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    # Compared as it is, the row number lets Spark keep the first rows of each task before it shuffles.
    return counts.withColumn("place", place).filter(F.col("place") <= size).select("lang", "gram", (F.col("place") - 1).alias("place"))


class Profiles:
    """The profiles of all languages, as one table of places."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.size = size
        self.langs = sorted({r[0] for r in rows})
        self.grams = np.unique(np.array([r[1] for r in rows], np.int64))
        self.places = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)
        lang = {x: i for i, x in enumerate(self.langs)}
        for name, gram, place in rows:
            self.places[lang[name], np.searchsorted(self.grams, gram)] = place

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest distance, and how near it is (0 to 1)."""
        grams, counts = ngrams(text or "")
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.lexsort((grams, -counts))[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        at = np.where(self.grams[at] == top, at, len(self.grams))
        places = self.places[:, at]
        out = np.where(places < 0, self.size, np.abs(places - np.arange(len(top)))).sum(axis=1)
        best = int(out.argmin())
        return self.langs[best], 1.0 - float(out[best]) / (self.size * len(top))


def identify(
    rows: DataFrame, profiles: DataFrame, names: tuple[str, str] = ("lang_pred", "score"), size: int = PROFILE_SIZE
) -> DataFrame:
    """``rows`` with the language of their ``text``, and how near it is (0 to 1), as further columns.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. Of equally near languages the first
    by name wins. Profiles are sent to all workers: they hold ``size`` rows a
    language, and more than 5,000 languages are refused.
    """
    if clash := {*names} & {*rows.columns}:
        raise ValueError(f"columns exist already: {sorted(clash)}")
    learned = [tuple(r) for r in profiles.limit(MAX_LANGUAGES * size + 1).collect()]
    if len(learned) > MAX_LANGUAGES * size:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    shared = rows.sparkSession.sparkContext.broadcast(learned)
    schema = T.StructType([*rows.schema, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    place = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(shared.value, size)
        for batch in batches:
            found = [known.nearest(t.as_py()) for t in batch.column(place)]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, langs, scores], schema.names)

    return rows.mapInArrow(run, schema)


def held_out(folds: int, fold: int = 2) -> Column:
    """Whether a document is kept from learning: by the checksum of its id; a NULL id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every stored document; a quarter is held out from learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(documents.select("doc_id", "text"), learn_profiles(documents.filter(~held_out(4))))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")
