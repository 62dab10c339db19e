"""Sampling documents so that sources, languages and topics get target shares.

Tokens are summed for every combination of the three marks. Iterative proportional
fitting (raking) then scales the combinations until the shares of each mark meet
their targets, with no combination sampled more than whole. Documents are kept
with the probability of their combination, so the targets are met in expectation.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.session import materialized

REST = "(other)"
ROUNDS = 500
#: Shares that miss their targets by less than this count as met.
CLOSE = 1e-3
#: Part of all tokens that a sample holds at least, however scarce a value with a target is.
LEAST = 0.25
log = logging.getLogger(__name__)


def listed(value: Column, targets: Mapping[str, float]) -> Column:
    """The mark itself if it has a target, else ``REST``; null counts as the rest."""
    return F.when(value.isin(*targets), value).otherwise(F.lit(REST))


def topic_of(text: Column, topics: Mapping[str, str]) -> Column:
    """The topic whose words (a regular expression) occur most often in the whole
    text; the first one on a tie, ``general`` if none occurs."""
    hits = F.array(*(F.struct(F.regexp_count(F.lower(text), F.lit(pattern)).alias("hits"), F.lit(-i).alias("order"),
                              F.lit(topic).alias("topic")) for i, (topic, pattern) in enumerate(topics.items())))
    return F.transform(F.array(F.array_max(hits)), lambda best: F.when(best["hits"] > 0, best["topic"])
                       .otherwise(F.lit("general")))[0]


def _fitted(tokens: np.ndarray, marks: list[np.ndarray], amounts: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """The part to keep of each combination so that the values' tokens come to
    ``amounts``, and by how much of the total the worst value misses its amount.
    If the marks contradict each other, all of them give way alike."""
    total = amounts[0].sum()
    part = np.full(len(tokens), min(1.0, total / tokens.sum()))

    def factors(m, wanted):
        now = np.bincount(m, tokens * part, len(wanted))
        return np.divide(wanted, now, out=np.zeros(len(wanted)), where=now > 0)[m], np.abs(now - wanted).max() / total

    for _ in range(ROUNDS):
        off = 0.0
        for m, wanted in zip(marks, amounts):
            factor, missed = factors(m, wanted)
            off, part = max(off, missed), np.minimum(part * factor, 1)
        if off < 1e-6:
            return part, off
    if off >= CLOSE:
        for _ in range(ROUNDS):
            found = [factors(m, wanted) for m, wanted in zip(marks, amounts)]
            part = np.minimum(part * np.prod([factor for factor, _ in found], axis=0) ** (1 / len(marks)), 1)
        off = max(factors(m, wanted)[1] for m, wanted in zip(marks, amounts))
    return part, off


def _amounts(held: np.ndarray, share: np.ndarray, total: float) -> np.ndarray:
    """The tokens of each value in a sample of ``total``. Values that hold less than
    their share stay whole, and the others divide what is left by their shares."""
    amounts, whole = share * total, np.zeros(len(held), bool)
    while (short := ~whole & (amounts > held)).any():
        whole |= short
        open_share = np.where(whole, 0, share)
        amounts = np.where(whole, held, open_share * (total - held[whole].sum()) / max(open_share.sum(), 1e-12))
    return amounts


def _largest(held: np.ndarray, share: np.ndarray) -> float:
    """The largest sample in which all values can keep the proportions of their shares."""
    return np.divide(held, share, out=np.full(len(held), np.inf), where=share > 0).min()


def raked(tokens: np.ndarray, marks: list[np.ndarray], shares: list[np.ndarray], least: float = LEAST) -> np.ndarray:
    """For each combination, the part of its tokens to keep, 1 at most.

    ``marks[m][c]`` is combination c's value of mark m, ``shares[m]`` the target
    share of each value. As many tokens are kept as the scarcest value allows, but no
    fewer than the part ``least`` of all: values that cannot fill their share of that
    are kept whole and leave the rest of it to the others, as do values without tokens.
    So the sample shrinks evenly to its least size as a value becomes scarce. When the
    targets contradict each other, a smaller sample is taken as long as it comes closer
    to them, down to the same size.
    """
    held = [np.bincount(m, tokens, len(s)) for m, s in zip(marks, shares)]
    wanted = [np.where(h > 0, s, 0) for h, s in zip(held, shares)]
    wanted = [w / w.sum() for w in wanted]
    smallest = least * tokens.sum()
    total = max(smallest, min(map(_largest, held, wanted)))
    best, missed = _fitted(tokens, marks, [_amounts(h, w, total) for h, w in zip(held, wanted)])
    while missed >= CLOSE and total > smallest:
        total = max(smallest, total * 0.9)
        part, off = _fitted(tokens, marks, [_amounts(h, w, total) for h, w in zip(held, wanted)])
        if off > missed - CLOSE:
            break
        best, missed = part, off
    return best


def mixed(docs: DataFrame, keep: list[str], sources: Mapping[str, float], languages: Mapping[str, float], topics: Mapping[str, float],
          topic_words: Mapping[str, str], seed: int = 17, least: float = LEAST, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """The columns ``keep`` of each row of ``docs`` as struct ``row``, with its marks ``source``, ``lang``
    and ``topic``, its ``tokens`` (words), ``probability`` and whether it is ``sampled``.

    The mappings give target shares of all tokens; ``least`` is the part of them that is sampled whatever the shares. Values that are not listed, null
    among them, keep the share they have, and the targets divide the rest. Whether a row is sampled depends on its id and the
    seed only, so repeated rows go together, as do all rows without an id.
    Texts without words take part with no tokens. An empty table gives an empty one.
    """
    targets = {"source": dict(sources), "lang": dict(languages), "topic": dict(topics)}
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = materialized(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(id_col).alias("id"),
        listed(F.col(source_col), sources).alias("source"), listed(F.col(lang_col), languages).alias("lang"),
        listed(topic_of(text, topic_words), topics).alias("topic"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens")), "marked")
    cells = (marked.groupBy("source", "lang", "topic")
             .agg(F.sum("tokens").alias("tokens")).toPandas())
    cells["part"] = 1.0
    full = cells["tokens"] > 0
    if full.any():
        marks, shares = [], []
        for mark, given in targets.items():
            values = [*given, REST]
            marks.append(np.array([values.index(v) for v in cells.loc[full, mark]]))
            rest = cells.loc[cells[mark] == REST, "tokens"].sum() / cells["tokens"].sum()
            shares.append(np.array([*(s * (1 - rest) / sum(given.values()) for s in given.values()), rest]))
        tokens = cells.loc[full, "tokens"].to_numpy(float)
        part = raked(tokens, marks, shares, least)
        cells.loc[full, "part"] = part
        for (mark, given), m, share in zip(targets.items(), marks, shares):
            reached = np.bincount(m, tokens * part, len(share)) / (tokens @ part)
            missed = {v: f"{now:.3f} of {s:.3f}" for v, now, s in zip([*given, REST], reached, share) if abs(now - s) > 0.01}
            if missed:
                log.warning("target shares of %s that the tokens cannot meet: %s", mark, missed)
    parts = F.create_map(*chain.from_iterable(
        (F.lit("\n".join(key)), F.lit(float(part))) for *key, part in cells[["source", "lang", "topic", "part"]].values)
        ) if len(cells) else F.create_map().cast("map<string,double>")
    chance = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (marked.withColumn("probability", F.element_at(parts, F.concat_ws("\n", "source", "lang", "topic")))
            .withColumn("sampled", chance < F.col("probability"))
            .select("row", "source", "lang", "topic", "tokens", "probability", "sampled"))
