"""Turns plain chat transcripts into canonical turns, with roles found by a hidden Markov model.

A transcript is text in which speakers take turns, marked in many ways ("User:", "Q:",
"### Response:", a name) or not at all. Its lines are the steps of the model; a state is a role
together with whether the line opens that role's turn or continues it. A line is seen through its
speaker marker and its shape. Start, transition and emission probabilities are counted from
labelled transcripts, and Viterbi finds the likeliest roles of a whole transcript.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ROLES = ("system", "user", "assistant")
#: A line's label if it continues the turn of the line before.
CONTINUED = "continued"
#: State 2 * role opens a turn of that role, the next one continues it.
STATES = 2 * len(ROLES)

#: Speaker names that tell the role.
SPEAKERS = {
    "system": ("system", "context", "instructions"),
    "user": ("user", "human", "you", "q", "question", "prompt", "customer", "instruction", "input"),
    "assistant": ("assistant", "ai", "bot", "chatbot", "a", "answer", "response", "output", "agent", "model"),
}
_KNOWN = {name: 1 + k for k, role in enumerate(ROLES) for name in SPEAKERS[role]}
_MARKER = re.compile(r"[ \t]{0,8}(?:#{1,6} |\*\*|\[|<\|?)?(\w[\w.-]{0,30}(?: \w{1,30})?)(?:\*\*:|:\*\*|:|\]:?|\|?>)[ \t]*")

#: How many values each feature of a line has: marker (none, one per role, another name), whether
#: the line before was blank (or there was none), whether it asks a question, and its length class.
FEATURES = (len(ROLES) + 2, 3, 2, 8)
_FIRST = np.concatenate(([0], np.cumsum(FEATURES)))[:-1]
_SEEN = int(sum(FEATURES))


def speaker(line: str) -> re.Match | None:
    """The marker that a line starts with, naming a speaker.

    A name that does not itself tell the role needs a letter and space after its marker, so that
    links ("https://") and times ("12:30") are none.
    """
    marker = _MARKER.match(line)
    if marker and marker[1].lower() not in _KNOWN:
        named = any(c.isalpha() for c in marker[1]) and (marker.end() == len(line) or line[marker.end() - 1] in " \t")
        return marker if named else None
    return marker


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: of the first state, of state after state, and of each feature value per state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def line_features(lines: list[str]) -> np.ndarray:
    """For every line the position of each of its feature values in the emission table."""
    out = np.empty((len(lines), len(FEATURES)), dtype=np.int64)
    before = 2
    for k, line in enumerate(lines):
        marker = speaker(line)
        out[k] = _KNOWN.get(marker[1].lower(), len(ROLES) + 1) if marker else 0, before, line.rstrip().endswith("?"), min(len(line).bit_length() * 2 // 3, FEATURES[3] - 1)
        before = int(not line.strip())
    return out + _FIRST


def _states(labels: list[str | None]) -> list[int]:
    """States of labelled lines; -1 where the role is unknown, which also breaks the chain."""
    states, role = [], -1
    for label in labels:
        if label == CONTINUED:
            states.append(2 * role + 1 if role >= 0 else -1)
        else:
            role = ROLES.index(label) if label in ROLES else -1
            states.append(2 * role if role >= 0 else -1)
    return states


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros(STATES * (1 + STATES + _SEEN), dtype=np.int64)
        start, step, emit = _tables(counts)
        for text, labels in zip(batch.column(0), batch.column(1), strict=True):
            lines, states = (text.as_py() or "").split("\n"), _states(labels.as_py() or [])
            if len(lines) != len(states):
                continue
            start[states[0]] += states[0] >= 0
            for a, b in zip(states, states[1:]):
                if a >= 0 and b >= 0:
                    step[a, b] += 1
            known = np.array(states) >= 0
            np.add.at(emit, (np.array(states)[known][:, None], line_features(lines)[known]), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts)], names=["cell", "n"])


def _tables(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, step, emit = np.split(cells, [STATES, STATES + STATES * STATES])
    return start, step.reshape(STATES, STATES), emit.reshape(STATES, _SEEN)


def fit(transcripts: DataFrame, text: str = "text", labels: str = "labels") -> RoleModel:
    """Count a model from all labelled transcripts.

    ``labels`` has one entry per line: the role whose turn the line opens, or ``CONTINUED``.
    Lines of other or null roles are left out, as are transcripts with another number of labels
    than lines. Without any rows every state is equally likely. Only the model's few hundred
    counts reach the driver.
    """
    cells = np.zeros(STATES * (1 + STATES + _SEEN))
    counted = transcripts.select(transcripts[text], transcripts[labels]).mapInArrow(_count, "cell int, n long")
    for row in counted.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[row["cell"]] = row["n"]
    start, step, emit = _tables(cells + 1.0)
    state = np.arange(STATES)
    # A turn is only continued by its own role, and no transcript starts with a continued turn.
    allowed = (state % 2 == 0)[None, :] | (state[:, None] // 2 == state[None, :] // 2)
    start, step = np.where(state % 2 == 0, start, 0), np.where(allowed, step, 0)
    groups = np.repeat(_FIRST, FEATURES)
    totals = np.add.reduceat(emit, _FIRST, axis=1)[:, np.searchsorted(_FIRST, groups)]
    with np.errstate(divide="ignore"):
        return RoleModel(np.log(start / start.sum()), np.log(step / step.sum(axis=1, keepdims=True)), np.log(emit / totals))


def likeliest_states(model: RoleModel, lines: list[str]) -> list[int]:
    """Viterbi: the likeliest state of every line, judged on the whole transcript."""
    seen = model.emit[:, line_features(lines)].sum(axis=2).T
    best, came = model.start + seen[0], np.zeros((len(lines), STATES), dtype=np.int8)
    for k in range(1, len(lines)):
        ways = best[:, None] + model.step
        came[k] = ways.argmax(axis=0)
        best = ways.max(axis=0) + seen[k]
    states = [int(best.argmax())]
    for k in range(len(lines) - 1, 0, -1):
        states.append(int(came[k, states[-1]]))
    return states[::-1]


def split_turns(model: RoleModel, text: str | None) -> list[dict[str, str]]:
    """The turns of one transcript: role, and text without its speaker marker and outer white space.

    A name that does not tell the role is only taken for a speaker, and left out, if it opens several
    turns; otherwise ("Note: ...") it is part of what was said.
    """
    if not text or not text.strip():
        return []
    lines, turns = text.split("\n"), []
    states = likeliest_states(model, lines)
    markers = [speaker(line) if state % 2 == 0 else None for state, line in zip(states, lines, strict=True)]
    opened = Counter(marker[1].lower() for marker in markers if marker)
    for state, line, marker in zip(states, lines, markers, strict=True):
        if state % 2 == 0:
            turns.append((ROLES[state // 2], []))
            if marker and (marker[1].lower() in _KNOWN or opened[marker[1].lower()] > 1):
                line = line[marker.end():]
        turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns]


def parse(transcripts: DataFrame, model: RoleModel, text: str = "text") -> DataFrame:
    """Add ``turns``, an array of (role, text), replacing a column of that name.

    Every transcript is read whole, on its own, without a shuffle. Null, empty and blank ones have
    no turns; repeated rows are parsed alike.
    """
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def split(texts: pa.Array) -> pa.Array:
        return pa.array([split_turns(model, one.as_py()) for one in texts], kind)

    return transcripts.withColumn("turns", F.arrow_udf(split, "array<struct<role:string,text:string>>")(transcripts[text]))


def render(turns: str | Column) -> Column:
    """Turns as one canonical text: ``<|role|>``, the turn and ``<|end|>``, each on its own line.

    A ``<|`` inside a turn is written ``< |``, so that no text can pass for a role.
    """
    def one(turn: Column) -> Column:
        return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit("\n<|end|>\n"))

    return F.array_join(F.transform(turns, one), "")


def canonical_chats(transcripts: DataFrame, learn: Column, text: str = "text", labels: str = "labels") -> DataFrame:
    """Parse and render all transcripts with a model learnt from the rows where ``learn`` holds.

    Adds ``turns`` and ``rendered``; ``labels`` are only read from the rows learnt from.
    """
    parsed = parse(transcripts, fit(transcripts.where(learn), text, labels), text)
    return parsed.withColumn("rendered", render("turns"))
