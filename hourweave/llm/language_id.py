"""Language identification by mixture inference over byte trigrams.

Training counts the byte trigrams of labelled texts per language.  For a new
text, expectation-maximisation estimates which share of it each language
wrote: the text is cut into short stretches, each stretch has a likelihood
under every language, and the shares are fitted to them.  Languages enter the
set in the order of their shares for as long as the penalised likelihood
(BIC) improves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.sources.tables import read_table

#: Trigrams are hashed into this many cells; a model holds one number per language and cell.
CELLS = 1 << 16
#: Trigrams in a stretch that one language is taken to have written.
STRETCH = 64
#: Each byte stands in three trigrams, so log-likelihoods count a third.
OVERLAP = 3
PASSES = 12
UNDETERMINED = "und"

_FOLD = np.full(256, ord(" "), np.uint32)
_FOLD[128:] = np.arange(128, 256)
for _upper in range(ord("A"), ord("Z") + 1):
    _FOLD[_upper] = _FOLD[_upper + 32] = _upper + 32


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all trigrams, texts one after another with a space on either side, and where each text starts."""
    data = _FOLD[np.frombuffer(b" " + b"  ".join(texts) + b"  ", np.uint8)]
    cells = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    return cells, np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, cell, n): how often each trigram cell occurs per language in ``labelled`` (text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            langs = np.array(part.column("lang").to_pylist(), object)
            texts = utf8(part.column("text"))
            for lang in set(langs):
                cells, _ = _trigrams([texts[i] for i in np.flatnonzero(langs == lang)])
                counts[lang] = counts.get(lang, 0) + np.bincount(cells, minlength=CELLS)
        for lang, n in counts.items():
            cells = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells.astype(np.int32)), pa.array(n[cells])],
                ["lang", "cell", "n"],
            )

    rows = labelled.where("lang is not null and text is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    return rows.mapInArrow(run, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in alphabetical order and their log-probability per trigram cell.

    All labelled rows are counted on the cluster; the driver gets at most
    ``CELLS`` numbers per language.
    """
    counts = trigram_counts(labelled).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), CELLS), 0.5)
    table[counts["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(int), counts["cell"].to_numpy(int)] += counts["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32) if langs else table


def _fit(stretches: np.ndarray, owner: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per text, and the log-likelihood they reach."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    top = stretches.max(axis=1, keepdims=True)
    likelihood = np.exp(stretches - top)
    n = np.diff(np.append(first, len(owner)))[:, None]
    for _ in range(PASSES):
        joint = likelihood * shares[owner] + 1e-300 * allowed[owner]
        total = joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint / total, first, axis=0) / n
    total = (likelihood * shares[owner]).sum(axis=1) + 1e-300
    return shares, np.add.reduceat(np.log(total) + top[:, 0], first)


def mixtures(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text over its selected set, and how sure its main language is."""
    cells, starts = _trigrams(texts)
    ends = np.append(starts[1:], len(cells))
    cuts = [np.arange(a, b, STRETCH) for a, b in zip(starts, ends)]
    first = np.concatenate([[0], np.cumsum([len(c) for c in cuts])[:-1]]).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in cuts])
    where = np.concatenate(cuts)
    stretches = np.stack([np.add.reduceat(row[cells], where, dtype=np.float64) for row in table], axis=1) / OVERLAP

    alone = np.add.reduceat(stretches, first, axis=0)
    shares, _ = _fit(stretches, owner, first, np.ones_like(alone))
    order = np.argsort(-shares, axis=1, kind="stable")
    order = np.where(order[:, :1] == alone.argmax(axis=1)[:, None], order, np.argsort(-alone, axis=1, kind="stable"))
    n = np.bincount(owner, minlength=len(texts))
    rows = np.arange(len(texts))
    allowed = np.zeros_like(alone)
    allowed[rows, order[:, 0]] = 1
    best, chosen = alone.max(axis=1), allowed.copy()
    growing = np.ones(len(texts), bool)
    for size in range(1, table.shape[0]):
        allowed[rows, order[:, size]] = 1
        fitted, reached = _fit(stretches, owner, first, allowed)
        score = reached - 0.5 * size * np.log(np.maximum(n, 2))
        growing &= score > best
        if not growing.any():
            break
        best[growing], chosen[growing] = score[growing], fitted[growing]
    sure = np.exp(alone - alone.max(axis=1, keepdims=True))
    main = chosen.argmax(axis=1)
    return chosen, chosen[rows, main] * sure[rows, main] / sure.sum(axis=1)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def identify(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Main language of every document: its columns in the struct ``document``, then lang_pred, score and shares.

    ``labelled`` (text, lang) trains the model; rows without text or language
    are left out.  Of ``documents`` only text is read.  ``score``
    (0 to 1) is the main language's share of the text times its probability;
    ``shares`` maps each selected language to its share.  A text that is null,
    empty or has no letter gets ``und``, score 0 and no shares, and so does
    every text if there is nothing to learn from.  Repeated rows give repeated
    results; equal shares go to the alphabetically first language.
    """
    langs, table = train(labelled)
    model = documents.sparkSession.sparkContext.broadcast((langs, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = model.value
        for part in slices(batches, "text"):
            texts = utf8(part.column("text"))
            found = np.array([bool(names) and _has_letter(t) for t in texts], bool)
            lang, score, mix = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
            if found.any():
                shares, sure = mixtures([t for t, f in zip(texts, found) if f], known)
                score[found] = sure
                for row, share in zip(np.flatnonzero(found), shares):
                    lang[row] = names[share.argmax()]
                    mix[row] = [(names[i], float(share[i])) for i in np.flatnonzero(share > 0)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(lang), pa.array(score), pa.array(mix, pa.map_(pa.string(), pa.float64()))],
                [*part.schema.names, "lang_pred", "score", "shares"],
            )

    # Numbered names keep the document's own columns apart from those added here.
    names = documents.columns
    numbered = documents.toDF(*(f"c{i}" for i in range(len(names)))).withColumnRenamed(f"c{names.index('text')}", "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema.fields)
    found = numbered.mapInArrow(run, f"{schema}, lang_pred string, score double, shares map<string,double>")
    document = F.struct(*(F.col(c).alias(name) for c, name in zip(numbered.columns, names)))
    return found.select(document.alias("document"), "lang_pred", "score", "shares")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    found = identify(documents.select("doc_id", "text"), documents.where(~held_out(F.col("doc_id"))))
    doc_id = F.col("document.doc_id")
    return found.select(doc_id, held_out(doc_id).alias("held_out"), "lang_pred", "score", "shares")
