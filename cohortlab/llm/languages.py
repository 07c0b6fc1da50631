"""Language of whole texts: scripts narrow the candidates, Viterbi labels spans of mixed-language text."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: About so many labelled documents of each language are learned from.
LEARNED_DOCUMENTS = 2000
#: Letter groups are hashed into so many features.
FEATURES = 1 << 15
#: Log-likelihood that a change of language inside a text costs.
SWITCH_PENALTY = 20.0
#: Share of a language's letters that makes a script one of its own.
SCRIPT_SHARE = 0.01

#: First and last code point of the main scripts' letters.
SCRIPT_RANGES = [
    (0x0041, 0x024F, "Latin"), (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"), (0x0531, 0x058F, "Armenian"),
    (0x0590, 0x05FF, "Hebrew"), (0x0600, 0x077F, "Arabic"), (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"),
    (0x0B80, 0x0BFF, "Tamil"), (0x0E00, 0x0E7F, "Thai"), (0x10A0, 0x10FF, "Georgian"), (0x1E00, 0x1EFF, "Latin"),
    (0x3040, 0x30FF, "Kana"), (0x3400, 0x9FFF, "Han"), (0xAC00, 0xD7AF, "Hangul")]
SCRIPTS = sorted({name for *_, name in SCRIPT_RANGES}) + ["other"]
_STARTS = [start for start, *_ in SCRIPT_RANGES]


@lru_cache(maxsize=100_000)
def _script(letter: str) -> int:
    k = bisect_right(_STARTS, ord(letter)) - 1
    known = k >= 0 and ord(letter) <= SCRIPT_RANGES[k][1]
    return SCRIPTS.index(SCRIPT_RANGES[k][2] if known else "other")


def word_script(word: str) -> int:
    """Number of the script of a word's first letter; -1 without letters."""
    return next((_script(c) for c in word if c.isalpha()), -1)


class Words:
    """The words of many texts: the distinct ones, and which of them each text holds in order."""

    def __init__(self, texts: list[str | None]):
        spaced = pc.utf8_lower(pa.array([t or "" for t in texts], pa.large_string()))
        lists = pc.utf8_split_whitespace(spaced)
        encoded = lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.which = encoded.indices.to_numpy(zero_copy_only=False)
        self.borders = lists.offsets.to_numpy()
        self.scripts = np.fromiter(map(word_script, self.distinct), np.int64, len(self.distinct))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashed groups of three and four bytes of each distinct word with a space around it; where each starts."""
        raw = [f" {word} ".encode() for word in self.distinct]
        b = np.frombuffer(b"".join(raw) + b"   ", np.uint8).astype(np.uint32)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        three = b[:-3] * np.uint32(0x9E3779B1) + b[1:-2] * np.uint32(0x85EBCA6B) + b[2:-1] * np.uint32(0xC2B2AE35)
        four = three + b[3:] * np.uint32(0x27D4EB2F) + np.uint32(1)
        mixed = np.stack([three, four], 1)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        return (mixed >> np.uint32(17)).astype(np.int64), np.cumsum(sizes) - sizes


@dataclass
class LanguageModel:
    """Log-probabilities of features by language (FEATURES x languages) and each script's languages."""

    languages: list[str]
    weights: np.ndarray
    written: np.ndarray  # scripts x languages, boolean

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each distinct word by language, 0 for the likeliest; all 0 without letters.

        Only languages written in the word's script stay in the race; a script that none is written in says nothing.
        """
        features, starts = words.features()
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.weights[features[:, 0]] + self.weights[features[:, 1]], starts)
        candidates = self.written[words.scripts]
        scores = np.where(candidates, scores, -1e3)
        silent = (words.scripts < 0) | ~candidates.any(1)
        scores -= scores.max(1, keepdims=True)
        scores[silent] = 0
        return np.maximum(scores, -50)


def single_language(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> int:
    """The language of all words of a text, if no stretch in others gains what the changes would cost; else -1."""
    best = int(scores.sum(0, dtype=np.float64).argmax())
    ahead = np.cumsum(scores - scores[:, best:best + 1], 0, dtype=np.float64)
    gain = ahead - np.minimum(np.minimum.accumulate(ahead, 0), 0)
    # one change can give a stretch at each end of the text, every further one a stretch between them
    ends = max(ahead.max(), 0) + gain[-1].max()
    return best if gain.max() <= penalty and ends <= penalty else -1


def label_words(texts: list[np.ndarray], penalty: float = SWITCH_PENALTY) -> list[np.ndarray]:
    """Likeliest language of each word when every change of language costs ``penalty`` (Viterbi).

    Takes the word scores of many non-empty texts and steps through all of them together, a position at a time.
    """
    if not texts:
        return []
    lengths = np.array([len(scores) for scores in texts])
    rank = np.empty(len(texts), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(texts))
    active = np.searchsorted(np.sort(-lengths), -np.arange(lengths.max()))  # texts that reach each position
    first = np.cumsum(active) - active
    ends = np.cumsum(lengths)
    place = first[np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)] + np.repeat(rank, lengths)
    scores = np.empty((ends[-1], texts[0].shape[1]), np.float32)
    scores[place] = np.concatenate(texts)

    value, came_from = scores[:active[0]].astype(np.float64), np.empty(scores.shape, np.int16)
    stay = np.arange(scores.shape[1])
    for start, n in zip(first[1:].tolist(), active[1:].tolist()):
        now = value[:n]
        changed = now.max(1, keepdims=True) - penalty
        came_from[start:start + n] = np.where(now < changed, now.argmax(1)[:, None], stay)
        value[:n] = np.maximum(now, changed) + scores[start:start + n]
    path, state, rows = np.empty(len(scores), np.int64), value.argmax(1), np.arange(len(texts))
    for start, n in zip(first[::-1].tolist(), active[::-1].tolist()):
        path[start:start + n] = state[:n]
        if start:
            state[:n] = came_from[start + rows[:n], state[:n]]
    return np.split(path[place], ends[:-1])


def learning_sample(labelled: DataFrame, documents: int) -> DataFrame:
    """About ``documents`` rows of each language (lang, text), chosen by a hash of doc_id.

    The sizes have a row per language, far less than the model holds for it, so they go to the texts and no text is moved.
    """
    labelled = labelled.select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(F.broadcast(sizes), "lang").where(place * F.col("n") < documents).select("lang", "text")


def learn_languages(labelled: DataFrame, documents: int = LEARNED_DOCUMENTS) -> LanguageModel:
    """Learn from labelled rows (doc_id, text, lang not null): about ``documents`` texts of each language.

    The sample is chosen by a hash of doc_id, so it is the same in every run. Only counts of hashed features and
    scripts by language reach the driver; their number depends on the languages, not on the data's size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                words = Words(batch.column(1).filter(pa.array(langs == lang)).to_pylist())
                if not words.distinct:
                    continue
                uses = np.bincount(words.which, minlength=len(words.distinct))
                features, starts = words.features()
                lettered = np.repeat(uses * (words.scripts >= 0), np.diff(np.append(starts, len(features))))
                counts = np.bincount(features.ravel(), np.repeat(lettered, 2), FEATURES + len(SCRIPTS))
                counts[FEATURES:] += np.bincount(words.scripts[words.scripts >= 0], uses[words.scripts >= 0], len(SCRIPTS))
                seen[lang] = seen.get(lang, 0) + counts
        for lang, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "feature": pa.array(at, pa.int32()), "n": counts[at]})

    counts = (learning_sample(labelled, documents).mapInArrow(count, "lang string, feature int, n double").groupBy("lang", "feature")
              .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((FEATURES + len(SCRIPTS), len(languages)))
    table[counts["feature"], counts["lang"].map(languages.index)] = counts["n"]
    features, scripts = table[:FEATURES] + 0.5, table[FEATURES:]
    return LanguageModel(languages, np.log(features / features.sum(0)).astype(np.float32),
                         scripts > SCRIPT_SHARE * scripts.sum(0))


def label_languages(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Label every whole text of column ``text``.

    Returns the columns ``keep`` (default: all; own columns of the new names are replaced) and lang_pred (the language of most words with letters; ``und`` if the text is null or has no letters, or
    nothing was learned), score (that language's share of these words times its odds against the next one, 0
    to 1) and spans (start and end in words, lang), which together cover all words of the text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    new = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    keep = [c for c in (documents.columns if keep is None else keep) if c not in ("lang_pred", "score", "spans")]

    def label(texts: list[str | None]) -> Iterator[tuple]:
        model = shared.value
        words = Words(texts)
        if not model.languages:
            yield from ((UNDETERMINED, 0.0, []) for _ in texts)
            return
        scores, names = model.word_scores(words), model.languages
        which = [words.which[a:b] for a, b in zip(words.borders[:-1].tolist(), words.borders[1:].tolist())]
        single = [single_language(scores[w]) if len(w) else 0 for w in which]
        mixed = iter(label_words([scores[w] for w, language in zip(which, single) if language < 0]))
        for w, language in zip(which, single):
            path = next(mixed) if language < 0 else np.full(len(w), language)
            lettered = words.scripts[w] >= 0
            if not lettered.any():
                yield UNDETERMINED, 0.0, []
                continue
            held = np.bincount(path[lettered], minlength=len(names))
            best = int(held.argmax())
            total = scores[w[path == best]].sum(0, dtype=np.float64)
            odds = 1 / np.exp(np.minimum(total - total[best], 0)).sum()
            cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
            yield (names[best], float(held[best] / lettered.sum() * odds),
                   [{"start": a, "end": b, "lang": names[path[a]]} for a, b in zip(cuts, cuts[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                langs, scores, spans = zip(*label(part.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(langs), pa.array(scores, pa.float64()),
                                                  pa.array(spans, pa.list_(span))], [*keep, "lang_pred", "score", "spans"])

    kept = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    return documents.select(F.col("text").alias("_text"), *keep).mapInArrow(run, f"{kept}, {new}" if keep else new)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept out of learning to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(documents.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))))
    return label_languages(documents, model, ["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
