"""Allow or block URLs using glob rules, matched in a single pass by a Shift-And automaton.

Each glob state is one bit in a bitmask of 64-bit words. Each URL byte advances all states with
one shift and two table lookups, regardless of the number of rules or wildcards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.errors import InputError
from swipesift.llm.batches import Columns, with_computed_columns
from swipesift.llm.tables import sanitize_text
from swipesift.operators.arrays import Ragged

ALLOW, BLOCK = "allow", "block"

# Cap the automaton size: it uses 64 bytes per state and is broadcast to every executor.
MAX_STATES = 1_000_000

_STATE_WORDS_PER_BATCH = 1 << 16
_ESCAPES = str.maketrans({char: f"\\{char}" for char in "*?\\"})
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class SiteRule:
    """An allow/block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule name reported in the output."""
        return self.host.translate(_LOWER_CASE) + self.path

    @property
    def globs(self) -> tuple[str, str]:
        """The globs for the host itself and for its subdomains."""
        host_glob = self.name.translate(_ESCAPES) + "*"
        return host_glob, f"*.{host_glob}"


@dataclass(frozen=True)
class GlobRule:
    """An allow/block rule for URLs whose concatenated host and path fully match a glob.

    `*` matches any text and `?` any single character. Before the glob's first slash, both match
    only within the host. A backslash escapes the next character.
    """

    verdict: str
    glob: str


class Automaton:
    """A Shift-And automaton over a list of globs, each with a start state and one per byte."""

    def __init__(self, globs: Sequence[str]) -> None:
        if sum(len(glob.encode()) + 1 for glob in globs) > MAX_STATES:
            raise InputError(f"The URL rules need more than {MAX_STATES} states.")
        chains = [_states(glob) for glob in globs]
        lengths = np.array([len(chain) for chain in chains], np.int64)
        self._last_states = np.cumsum(lengths) - 1
        n_words = int(lengths.sum()) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        for state, (entry_bytes, loop_bytes) in enumerate(
            pair for chain in chains for pair in chain
        ):
            self._enter[entry_bytes, state // 64] |= np.uint64(1 << state % 64)
            self._stay[loop_bytes, state // 64] |= np.uint64(1 << state % 64)
        self._initial = _build_state_mask(self._last_states - lengths + 1, n_words)
        self._final = _build_state_mask(self._last_states, n_words)

    def first_matches(self, texts: Ragged) -> np.ndarray:
        """Return each text's first matching glob index, or the glob count if none matches."""
        matches = np.empty(len(texts), np.int64)
        longest_first = np.argsort(-texts.lengths)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._initial))
        for start in range(0, len(texts), batch_size):
            indices = longest_first[start : start + batch_size]
            matches[indices] = self._lowest_accepted(
                self._run(texts.take(indices)) & self._final
            )
        return matches

    def _run(self, longest_first: Ragged) -> np.ndarray:
        states = np.tile(self._initial, (len(longest_first), 1))
        lengths = longest_first.lengths
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, n_texts in enumerate(active_counts):
            active = states[:n_texts]
            byte = longest_first.values[longest_first.offsets[:n_texts] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._enter[byte] | active & self._stay[byte]
        return states

    def _lowest_accepted(self, accepted: np.ndarray) -> np.ndarray:
        word_idx = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(accepted)), word_idx]
        state = 64 * word_idx + np.bitwise_count(~word & (word - 1))
        return np.where(
            word, np.searchsorted(self._last_states, state), len(self._last_states)
        )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    glob_rules: Sequence[GlobRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `glob` and `verdict` columns based on `url`.

    The longest matching site rule takes precedence and is reported in `rule`; ties go to the
    earlier rule. Otherwise the first matching glob rule applies, falling back to `default`.
    `glob` holds the matched pattern.

    The host follows the first `://` and has A-Z lowercased; query and fragment are ignored. A
    null URL, or one without `://`, has an empty host and path. All rows are preserved, including
    duplicates.
    """
    longest_first = sorted(site_rules, key=lambda rule: -len(rule.name))
    outcomes = [
        (rule.name, glob, rule.verdict) for rule in longest_first for glob in rule.globs
    ]
    outcomes += [(None, rule.glob, rule.verdict) for rule in glob_rules]
    automaton = pages.sparkSession.sparkContext.broadcast(
        Automaton([row[1] for row in outcomes])
    )
    outcome_columns = {
        name: pa.array(values, pa.string())
        for name, values in zip(
            ("rule", "glob", "verdict"), zip(*outcomes, (None, None, default))
        )
    }

    def classify_batch(normalized_urls: pa.Array) -> Columns:
        matches = automaton.value.first_matches(Ragged.from_binary(normalized_urls))
        return {name: values.take(matches) for name, values in outcome_columns.items()}

    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    parts = {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    ddl = "rule string, glob string, verdict string"
    return with_computed_columns(
        pages.withColumns(parts), [F.concat(*parts)], classify_batch, ddl
    )


def _states(glob: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each state's entry bytes (from the previous state) and self-loop bytes."""
    all_bytes = np.arange(256)
    no_bytes = all_bytes[:0]
    continuation_bytes = all_bytes[0x80:0xC0]
    wildcard_bytes = all_bytes[all_bytes != ord("/")]
    # Start states have no incoming transitions, so no bits carry over from the previous glob.
    states = [(no_bytes, no_bytes)]
    glob_bytes = iter(glob.encode())
    for byte in glob_bytes:
        if byte == ord("*"):
            states[-1] = (states[-1][0], wildcard_bytes)
        elif byte == ord("?"):
            states.append(
                (np.setdiff1d(wildcard_bytes, continuation_bytes), continuation_bytes)
            )
        else:
            literal = next(glob_bytes, byte) if byte == ord("\\") else byte
            states.append((all_bytes[literal : literal + 1], no_bytes))
            wildcard_bytes = all_bytes if literal == ord("/") else wildcard_bytes
    return states


def _build_state_mask(states: np.ndarray, n_words: int) -> np.ndarray:
    bits = np.zeros(64 * n_words, bool)
    bits[states] = True
    return np.packbits(bits, bitorder="little").view("<u8")
