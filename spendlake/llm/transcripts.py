"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

Splitting on every "Name:" fails on real logs: answers quote dialogue, code contains labels,
speakers have arbitrary names and some turns have no marker. A hidden Markov model (HMM) handles
these cases. Each state pairs a role with whether the line starts a turn, the observations are
categorical line features, and Viterbi decoding finds the most likely path for a whole transcript.

Each transcript is one row, so parsing needs no shuffle. Fitting only sums a fixed number of counts.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import lengths_to_offsets

ROLES = ("system", "user", "assistant")

# Common speaker labels for each role in chat logs.
SPEAKER_WORDS = {
    "system": "system instructions context sistema système",
    "user": "user human customer client me q question usuario usuário utilisateur benutzer",
    "assistant": "assistant ai bot agent model a answer asistente assistente assistent",
}

_ROLE_BY_WORD = {
    word: k for k, role in enumerate(ROLES) for word in SPEAKER_WORDS[role].split()
}
_SPEAKER_MARKER_PATTERN = re.compile(
    r"(?P<time>\[\d\d?:\d\d(?::\d\d)?\] )?(?P<open>#{1,4} |\*\*|\[|<\|?)?"
    r"(?P<speaker>[^\W\d_]\w{0,19}(?: \w{1,20})?)(?P<close>:\*\*|\*\*:|\]:?|\|?>|:)(?: |$)"
)

# A marker is a known role, one of the two most frequent unknown speakers, or a non-speaker label.
_FIRST_STRANGER = 3
_STRAY = 5
_UNMARKED = 6
_NO_MARKERS = 7
_BLANK, _FENCED, _INDENTED, _PLAIN = range(4)

# State 2r starts a turn of role r and state 2r + 1 continues it.
_N_STATES = 2 * len(ROLES)
_FEATURE_SIZES = {"marker and gap": 16, "shape": 4, "ending": 4, "length": 6}
_FEATURE_OFFSETS = lengths_to_offsets(np.array(list(_FEATURE_SIZES.values())))
_N_COUNTS = (_N_STATES + 1 + _FEATURE_OFFSETS[-1]) * _N_STATES
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))


def _classify_line_shapes(lines: list[str]) -> Iterator[int]:
    """Classify each line as blank, fenced, indented or plain. Unclosed code fences are ignored."""
    fences = [line.count("```") % 2 for line in lines]
    remaining_fences = sum(fences)
    in_code_block = False
    for line, is_fence in zip(lines, fences, strict=True):
        if in_code_block:
            yield _FENCED
        elif not line.strip():
            yield _BLANK
        else:
            yield _INDENTED if line[0] in " \t>" else _PLAIN
        if is_fence:
            remaining_fences -= 1
            in_code_block = not in_code_block and remaining_fences > 0


def _classify_markers(markers: list[re.Match | None]) -> list[int]:
    """Classify each line's marker. Only labels in the transcript's primary style are speakers.

    The primary style is that of the first line if it has a marker, and otherwise the first style
    that names a known role or occurs more than once.
    """
    labels = [
        ((bool(m["time"]), m["open"], m["close"]), m["speaker"].lower())
        for m in markers
        if m
    ]
    style_counts = Counter(style for style, _ in labels)
    styles = (
        style
        for style, speaker in labels
        if speaker in _ROLE_BY_WORD or style_counts[style] > 1
    )
    primary_style = labels[0][0] if markers[0] else next(styles, None)
    turn_counts = Counter(
        name
        for style, name in labels
        if style == primary_style and name not in _ROLE_BY_WORD
    )
    top_speakers = dict(turn_counts.most_common(2))
    seen_roles = {
        _ROLE_BY_WORD.get(speaker)
        for style, speaker in labels
        if style == primary_style
    }
    unknown_speakers = (
        []
        if seen_roles >= {1, 2}
        else [name for name in turn_counts if name in top_speakers]
    )
    kind_by_speaker = _ROLE_BY_WORD | {
        name: _FIRST_STRANGER + k for k, name in enumerate(unknown_speakers)
    }
    kinds = (
        kind_by_speaker.get(speaker, _STRAY) if style == primary_style else _STRAY
        for style, speaker in labels
    )
    return [
        next(kinds) if m else _UNMARKED if primary_style else _NO_MARKERS
        for m in markers
    ]


def _extract_features(text: str) -> tuple[list[str], list[int], np.ndarray]:
    """Return a transcript's lines, their speaker marker lengths and their feature indices."""
    lines = re.split(r"\r?\n", text)
    shapes = list(_classify_line_shapes(lines))
    markers = [
        _SPEAKER_MARKER_PATTERN.match(line) if s == _PLAIN else None
        for line, s in zip(lines, shapes)
    ]
    kinds = _classify_markers(markers)
    features = [
        (
            2 * kind + (prev_shape == _BLANK),
            shape,
            {"?": 1, ".": 2, ":": 3}.get(line.rstrip()[-1:], 0),
            min(len(line).bit_length() // 2, 5),
        )
        for line, kind, shape, prev_shape in zip(
            lines, kinds, shapes, [_BLANK, *shapes]
        )
    ]
    marker_lengths = [
        m.end() if kind < _STRAY else 0 for m, kind in zip(markers, kinds, strict=True)
    ]
    return lines, marker_lengths, np.array(features) + _FEATURE_OFFSETS[:-1]


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state path from log probabilities. `emissions` has a row per step."""
    scores = initial + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        path_scores = scores[:, None] + transitions
        backpointers[step] = path_scores.argmax(axis=0)
        scores = path_scores.max(axis=0) + emissions[step]
    states = [int(scores.argmax())]
    for prev_states in backpointers[:0:-1].tolist():
        states.append(prev_states[states[-1]])
    return states[::-1]


def _count_hmm_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate transition, initial-state and emission counts for one partition."""
    counts = np.zeros((_N_COUNTS // _N_STATES, _N_STATES), np.int64)
    for batch in batches:
        for text, turn_starts in zip(*(column.to_pylist() for column in batch.columns)):
            _, _, features = _extract_features(text)
            role_by_line = {
                turn["line"]: ROLES.index(turn["role"]) for turn in turn_starts
            }
            lines, states = [], [_N_STATES]
            for line in range(max(min(role_by_line), 0), len(features)):
                lines.append(line)
                states.append(
                    2 * role_by_line[line] if line in role_by_line else states[-1] | 1
                )
            states = np.array(states)
            np.add.at(counts, (states[:-1], states[1:]), 1)
            np.add.at(counts, (_N_STATES + 1 + features[lines], states[1:, None]), 1)
    yield pa.record_batch({"cell": np.arange(_N_COUNTS), "n": counts.ravel()})


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. `emissions` has one row per feature value and one column per state."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, smoothing: float = 0.1) -> "TranscriptModel":
        """Fit the model on rows of `text` and `openings`, the labelled turn starts.

        Each turn start has a zero-based `line` and a `role`. Turn starts with a null field or an
        unknown role are skipped, as are rows with null text. Pseudo-counts associate each role's
        labels with the start of its turn, so a model fitted on an empty DataFrame still parses
        clearly marked transcripts.
        """
        valid_starts = F.filter(
            "openings", lambda turn: turn.role.isin(*ROLES) & (turn.line >= 0)
        )
        train_df = labelled_df.select("text", valid_starts.alias("openings"))
        train_df = train_df.filter("text IS NOT NULL AND array_size(openings) > 0")
        counts = np.zeros(_N_COUNTS)
        partial_counts_df = train_df.mapInArrow(
            _count_hmm_statistics, "cell long, n long"
        )
        for cell, n in partial_counts_df.groupBy("cell").sum("n").collect():
            counts[cell] = n
        transitions, emissions = np.split(
            counts.reshape(-1, _N_STATES), [_N_STATES + 1]
        )

        from_state, to_state = np.indices(transitions.shape)
        transitions = (transitions + smoothing) * (
            (to_state % 2 == 0) | (to_state == from_state | 1)
        )
        emissions = emissions + smoothing
        for role in range(len(ROLES)):
            emissions[2 * role : 2 * role + 2, 2 * role] += 1
            emissions[2 * _UNMARKED : 2 * _UNMARKED + 2, 2 * role + 1] += 1
        by_feature = np.split(emissions, _FEATURE_OFFSETS[1:-1])
        emissions = np.vstack([values / values.sum(axis=0) for values in by_feature])
        with np.errstate(divide="ignore"):
            transitions = np.log(transitions / transitions.sum(axis=1, keepdims=True))
        return cls(transitions[-1], transitions[:-1], np.log(emissions))

    def parse(self, text: str | None) -> list[dict[str, str]]:
        """Parse one transcript into turns, stripping speaker markers and surrounding newlines."""
        if not text or text.isspace():
            return []
        lines, marker_lengths, features = _extract_features(text.strip("\r\n"))
        states = viterbi(
            self.initial, self.transitions, self.emissions[features].sum(axis=1)
        )
        turns: list[tuple[str, list[str]]] = []
        for line, marker_length, state in zip(
            lines, marker_lengths, states, strict=True
        ):
            role, is_continuation = divmod(state, 2)
            if is_continuation:
                turns[-1][1].append(line)
            else:
                turns.append((ROLES[role], [line[marker_length:]]))
        return [
            {"role": role, "content": "\n".join(turn_lines).strip("\n")}
            for role, turn_lines in turns
        ]

    def format_chats(self, transcripts_df: DataFrame) -> DataFrame:
        """Add `turns`, parsed from `text`, and `chat`, the turns rendered as ChatML.

        Existing columns with these names are replaced. Each row is parsed independently and in
        full, regardless of its other columns. Null or blank text yields no turns and an empty chat.
        Ties between paths go to the lower state index. Empty input produces an empty DataFrame.
        """

        @F.arrow_udf("array<struct<role:string,content:string>>")
        def parse(texts: pa.Array) -> pa.Array:
            return pa.array(map(self.parse, texts.to_pylist()), _TURNS_TYPE)

        parsed_df = transcripts_df.withColumn("turns", parse(F.make_valid_utf8("text")))
        return parsed_df.withColumn("chat", render_chatml("turns"))


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping start and end tags in content to prevent role injection."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(turn.content, r"<\|(?=im_(?:start|end)\|>)", "< |")
        return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", turn.role, content)

    return F.array_join(F.transform(turns, render_turn), "")
