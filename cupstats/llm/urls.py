"""URL filters: host and path rules first, then a character language-model ratio.

Addresses that a rule decides are the accepted and rejected examples of two
character models of variable order: the estimate after up to three characters
is smoothed with that after one character fewer, down to single characters.
An address without a rule is judged by its log-likelihood difference per
character against a threshold calibrated on examples the models did not count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cupstats.llm.words import slices, text_bytes

ORDER = 3
SMOOTHING = 2.0
CALIBRATION_FOLDS = 5
BINS, RANGE = 400, 4.0

# Characters as few symbols: letters without case, one for all digits, the
# marks that structure an address, one for everything else, and the start.
MARKS = "/.-_?=&:#%"
SYMBOLS = 2 + 26 + 1 + len(MARKS)
SYMBOL = np.ones(256, np.int64)
SYMBOL[[*string.digits.encode()]] = 2
for _letters in (string.ascii_lowercase, string.ascii_uppercase):
    SYMBOL[[*_letters.encode()]] = np.arange(3, 29)
SYMBOL[[*MARKS.encode()]] = np.arange(29, 29 + len(MARKS))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts rules look at; both are empty for a null or an address without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path follows it up to ``?``, ``#`` or the end.
    """
    found = F.instr(url, "://")
    rest = F.when(found > 0, F.substr(url, found + 3)).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"\A[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule is a host and the beginning of a path; it fits that host and all its
    subdomains.  Of equally long rules the one with the longer host wins.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def contexts(urls: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of addresses: a number per character for it and the ``ORDER`` before it, and offsets."""
    offsets, data = text_bytes(urls)
    for first, last in slices(offsets):
        bounds = offsets[first:last + 1] - offsets[first]
        sizes = np.diff(bounds)
        place = np.arange(bounds[-1]) + ORDER * (np.repeat(np.arange(last - first), sizes) + 1)
        padded = np.zeros(bounds[-1] + ORDER * (last - first), np.int64)
        padded[place] = SYMBOL[data[offsets[first]:offsets[last]]]
        code = np.zeros(len(place), np.int64)
        for back in range(ORDER, -1, -1):
            code = code * SYMBOLS + padded[place - back]
        yield code, bounds


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-probability of every character after every context, by code."""
    lower = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        table = counts.reshape(-1, SYMBOLS ** (order + 1)).sum(0).reshape(-1, SYMBOLS)
        total = table.sum(1, keepdims=True)
        shorter = np.tile(lower.reshape(-1, SYMBOLS), (len(table) // max(1, lower.size // SYMBOLS), 1))
        lower = (table + SMOOTHING * shorter) / (total + SMOOTHING)
    return np.log(lower).ravel()


@dataclass
class UrlModel:
    """Log-likelihood difference by code, and the value from which an address is accepted."""

    difference: np.ndarray
    threshold: float = 0.0

    def scores(self, urls: pa.Array) -> np.ndarray:
        """Accepted minus rejected log-likelihood per character; 0 for an empty address."""
        out = []
        for code, bounds in contexts(urls):
            total = np.concatenate([[0], np.cumsum(self.difference[code], dtype=float)])
            out.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))
        return np.concatenate([*out, np.zeros(0)])


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``rule``) with each address's ``score``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({**{c: batch.column(c) for c in ("page_id", "url", "rule")},
                                   "score": model.scores(batch.column("url"))})

    return pages.select("page_id", "url", "rule").mapInArrow(
        score, "page_id long, url string, rule string, score double")


def fit_urls(examples: DataFrame) -> UrlModel:
    """Learn from ``examples``: ``page_id``, ``url``, ``rule`` and ``accepted`` (1 or 0).

    The counts have at most ``SYMBOLS ** (ORDER + 1)`` cells, whatever the
    number of addresses.  Without examples of both kinds every score is 0.
    """
    spare = F.pmod(F.xxhash64("page_id", "url"), F.lit(CALIBRATION_FOLDS)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = np.asarray(batch.column("accepted"), np.int64)
            done = 0
            for code, bounds in contexts(batch.column("url")):
                own = np.repeat(kind[done:done + len(bounds) - 1], np.diff(bounds))
                done += len(bounds) - 1
                cell, n = np.unique(code * 2 + own, return_counts=True)
                yield pa.record_batch({"cell": cell, "n": n})

    counts = np.zeros((SYMBOLS ** (ORDER + 1), 2))
    for row in (examples.where(~spare).select("url", "accepted").mapInArrow(count, "cell long, n long")
                .groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row.cell // 2, row.cell % 2] = row.n
    if not counts.sum(0).all():
        return UrlModel(np.zeros(len(counts), np.float32))
    model = UrlModel((log_probabilities(counts[:, 1]) - log_probabilities(counts[:, 0])).astype(np.float32))

    # The threshold with the fewest errors when both kinds weigh the same.
    place = F.floor((F.col("score") + RANGE) * (BINS / (2 * RANGE)))
    found = (score_urls(examples.where(spare), model)
             .join(examples.select("rule", "accepted").distinct(), "rule")
             .groupBy("accepted", F.greatest(F.lit(0), F.least(F.lit(BINS - 1), place)).alias("bin"))
             .count().collect())
    kinds = np.zeros((2, BINS))
    for row in found:
        kinds[row.accepted, row.bin] += row["count"]
    share = kinds / np.maximum(kinds.sum(1, keepdims=True), 1)
    errors = np.concatenate([[0], np.cumsum(share[1])]) + 1 - np.concatenate([[0], np.cumsum(share[0])])
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    model.threshold = float(best[len(best) // 2] * 2 * RANGE / BINS - RANGE)
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every address.

    ``rules`` maps a host and path beginning such as ``example.org/en/`` to
    ``allow`` or ``block``.  The longest fitting rule decides; ``rule`` is null
    where none fits and the models decide.  A null or empty address scores 0
    and is allowed if the threshold is not above 0.  Repeated rows are judged
    one by one; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url", matching_rule(host, path, rules).alias("rule"))
    accepted = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"]).cast("int")
    model = fit_urls(ruled.where("rule is not null").withColumn("accepted", accepted))
    verdict = F.when(F.coalesce(accepted == 1, F.col("score") >= model.threshold), "allow").otherwise("block")
    return score_urls(ruled, model).select(
        "page_id", host.alias("host"), path.alias("path"), "rule", verdict.alias("verdict"), "score")
