"""Toxicity scores by weak supervision.

Many weak voters vote on each text: one for each word of an insult lexicon, one for
each word and each repeated word stem that labelled toxic texts use far more often
than others, and a few patterns. A generative label model estimates how often every voter fires on toxic
and on clean texts, and which voters merely repeat each other. Its posterior labels
train a linear classifier, which scores every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.hashing import NOT_LETTERS, hash_words, text_slices, word_hashes
from eventide.llm.labelled import MAX_TRAINING_ROWS, ROWS_AT_ONCE, fit_logistic, sigmoid, training_sample

# Insults by language: English, German, French, Spanish.
LEXICON = """
    idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic
    disgusting clown clowns imbecile jerk creep coward filth vermin retard freak fool ugly
    bastard bitch asshole shithead fuck fucking bullshit
    idioten dumm dummkopf abschaum wertlos widerlich versager arschloch miststück schwachkopf trottel
    imbécile crétin débile ordure minable salaud connard connasse abruti
    idiota imbécil estúpido basura asqueroso inútil patético cabrón gilipollas payaso
""".split()
# Words that address the reader, in the same languages.
ADDRESS = "you your youre u du dein deine ihr tu vous ton votre eres tú usted".split()
PATTERNS = ("disguised", "addressed", "several", "dense")
# Bytes of a stem; words that share one and occur together are often forms of one word.
STEM_BYTES = 6
# How often a given label is taken to be right when it is weighed against the votes.
FIRST_ACCURACY = 0.95


def _disguises() -> np.ndarray:
    """Digits and signs that stand for letters in disguised spellings."""
    table = np.arange(256, dtype=np.uint8)
    for sign, letter in zip(b"013457@$!", b"oieastasi", strict=True):
        table[sign] = letter
    return table


_UNDISGUISED = _disguises()


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, as sorted hashes of their words and stems, and the classifier's weights."""

    words: np.ndarray
    stems: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        inputs = features(votes(texts, self.words, self.stems), len(self.words))
        return sigmoid(inputs @ self.weights[:-1] + self.weights[-1])


def _found(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of hashes that are among the sorted ``known`` ones, and which each is."""
    if not len(known):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = np.flatnonzero(known[at] == hashes)
    return hit, at[hit]


def _stems(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the stems of all words that are long enough, and the row of each."""
    hashes, rows, starts, ends = word_hashes(data, offsets, NOT_LETTERS, stem=STEM_BYTES)
    long = np.flatnonzero(ends - starts >= STEM_BYTES)
    return hashes[long], np.searchsorted(rows, long, side="right") - 1


def votes(texts: pa.Array, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """One row per text: how often each voter's word occurs, how often each stem is
    repeated, then the patterns as 0/1."""
    n, insults, address = len(words), np.sort(hash_words(LEXICON)), np.sort(hash_words(ADDRESS))
    out = np.zeros((len(texts), n + len(stems) + len(PATTERNS)), dtype=np.float32)
    for first, end, data, offsets in text_slices(texts):
        hashes, rows, _, _ = word_hashes(data, offsets, NOT_LETTERS)
        part, size = out[first:end], end - first
        row_of = lambda hit, rows=rows: np.searchsorted(rows, hit, side="right") - 1
        hit, word = _found(hashes, words)
        np.add.at(part, (row_of(hit), word), 1)
        stemmed, owner = _stems(data, offsets)
        hit, stem = _found(stemmed, stems)
        np.add.at(part, (owner[hit], n + stem), 1)
        part[:, n : n + len(stems)] = np.maximum(part[:, n : n + len(stems)] - 1, 0)
        disguised, addressed, several, dense = part[:, n + len(stems) :].T
        plain, _ = _found(hashes, insults)
        folded, folded_rows, _, _ = word_hashes(data, offsets, NOT_LETTERS, _UNDISGUISED)
        masked, _ = _found(folded, insults)
        disguised[:] = np.bincount(row_of(masked, folded_rows), minlength=size) > np.bincount(row_of(plain), minlength=size)
        for back in (1, 2, 3):
            before = plain - back
            said = np.isin(hashes[np.maximum(before, 0)], address) & (before >= rows[row_of(plain)])
            addressed[row_of(plain[said])] = 1
        several[:] = (part[:, :n] > 0).sum(axis=1) >= 3
        dense[:] = part[:, :n].sum(axis=1) >= np.maximum(0.02 * np.diff(rows), 1)
    return out


def features(voted: np.ndarray, n_words: int) -> np.ndarray:
    """Classifier inputs: damped votes, how many words voted, and how often words and stems did."""
    words, stems = voted[:, :n_words], voted[:, n_words : -len(PATTERNS)]
    sums = [np.count_nonzero(words, axis=1), words.sum(axis=1), stems.sum(axis=1)]
    return np.column_stack([np.minimum(voted, 2), *(np.log1p(x).astype(voted.dtype) for x in sums)])


def label_model(fired: np.ndarray, label: np.ndarray, steps: int = 40) -> np.ndarray:
    """Posterior probability of toxic for each row of a 0/1 vote matrix.

    Expectation maximisation of a two-class model: each voter has its own rate of
    firing in either class. The given labels are one more voter, whose two rates are
    estimated like all others, starting from FIRST_ACCURACY. Voters whose leftover errors are
    correlated with those of others count less, by the number of voters that they repeat.
    """
    n, voters = fired.shape
    prior = np.log(label.mean() / (1 - label.mean()))
    given = np.where(label == 1, 1, -1) * np.log(FIRST_ACCURACY / (1 - FIRST_ACCURACY))
    posterior = sigmoid(given + prior)
    trust = np.ones(voters)
    for step in range(steps):
        rate = (fired.mean(axis=0) + 1e-4) * 0.5
        likely = posterior.astype(fired.dtype)
        toxic = (likely @ fired + rate) / (posterior.sum() + 0.5)
        clean = np.minimum(((1 - likely) @ fired + rate) / ((1 - posterior).sum() + 0.5), toxic)
        if step % 5 == 0:
            together = np.zeros((voters, voters))
            for first in range(0, n, ROWS_AT_ONCE):
                part = posterior[first : first + ROWS_AT_ONCE, None]
                left = fired[first : first + ROWS_AT_ONCE] - part * toxic - (1 - part) * clean
                together += left.T @ left
            spread = np.sqrt(np.diag(together) / n) + 1e-6
            related = np.abs(together) / n / spread[:, None] / spread
            np.fill_diagonal(related, 0)
            trust = 1 / (1 + np.where(related > 0.15, related, 0).sum(axis=1))
        right = (posterior @ label + 0.5) / (posterior.sum() + 1)
        wrong = ((1 - posterior) @ label + 0.5) / ((1 - posterior).sum() + 1)
        given = np.where(label == 1, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        on, off = np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))
        posterior = sigmoid(prior + given + fired @ (trust * (on - off)).astype(fired.dtype) + (trust * off).sum())
    return posterior


def _telling_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words, and of repeated stems, that far more toxic than clean texts contain,
    and at least one in 200 toxic ones, which bounds their number."""

    def distinct_terms(batches):
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_slices(batch.column("text")):
                hashes, rows, _, _ = word_hashes(data, offsets, NOT_LETTERS)
                owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                stemmed, stem_owner = _stems(data, offsets)
                for is_stem, term, row in ((False, hashes, owner), (True, stemmed, stem_owner)):
                    order = np.lexsort((term, row))
                    term, row = term[order], row[order]
                    again = np.zeros(len(term), dtype=bool)
                    again[1:] = (term[1:] == term[:-1]) & (row[1:] == row[:-1])
                    once = ~again
                    if is_stem:  # the second occurrence of each stem in a text
                        once = again & ~np.append(False, again[:-1])
                    yield pa.RecordBatch.from_pydict({
                        "term": term[once].view(np.int64),
                        "stem": np.full(int(once.sum()), is_stem),
                        "label": labels[first:][row[once]].astype(np.int32),
                    })

    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    told = (
        sample.mapInArrow(distinct_terms, "term long, stem boolean, label int")
        .groupBy("stem", "term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where(F.col("toxic") >= max(3, 0.005 * toxic))
        .where((F.col("toxic") + 0.5) / (toxic + 1) >= 8 * (F.col("clean") + 0.5) / (clean + 1))
        .collect()
    )
    pick = lambda stem: np.sort(np.array([r["term"] for r in told if r["stem"] == stem], dtype=np.int64).view(np.uint64))
    return pick(False), pick(True)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the voters' label model and the classifier on at most ``max_rows`` labelled
    texts that are not held out; only their votes come to the driver.

    Without labelled texts of both kinds the number of lexicon words alone decides.
    """
    sample = training_sample(documents, labels, label, max_rows, id_col, text_col)
    words, stems = _telling_terms(sample)
    words = np.unique(np.concatenate([hash_words(LEXICON), words]))

    def voted(batches):
        for batch in batches:
            rows = np.minimum(votes(batch.column("text"), words, stems), 255).astype(np.uint8)
            packed = pa.array([row.tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([packed, batch.column("label")], names=["votes", "label"])

    got = sample.mapInArrow(voted, "votes binary, label int").toArrow()
    width = len(words) + len(stems) + len(PATTERNS)
    rows = np.frombuffer(b"".join(got["votes"].to_pylist()), dtype=np.uint8).reshape(-1, width)
    target = got["label"].to_numpy().astype(float)
    if len(set(target)) < 2:
        weights = np.zeros(width + 4)
        weights[-4], weights[-1] = 3.0, -3.5
        return ToxicityModel(words, stems, weights)
    posterior = label_model((rows > 0).astype(np.float32), target)
    inputs = features(rows.astype(np.float32), len(words))
    weights = fit_logistic(inputs, posterior, ridge=0.5)
    scale = fit_logistic((inputs @ weights[:-1] + weights[-1])[:, None], target, ridge=1e-3)
    if scale[0] > 0:  # labels set the scale of the scores, so that thresholds mean probabilities
        weights = np.append(weights[:-1] * scale[0], weights[-1] * scale[0] + scale[1])
    return ToxicityModel(words, stems, weights)


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity(text)
