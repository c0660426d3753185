"""Benchmark overlap rules and the spaced-seed masks that are guaranteed to detect every overlap.

A mask such as 1111011 hashes only the tokens at its 1 positions, so an overlap is still detected when a word
has been substituted. In integer form, bit i of a mask is set if the mask selects token i.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lower, regexp_extract_all

from boomerang.errors import ModelError

# Unicode blocks for scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, Han and kana.
UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
MAX_WINDOW = 62


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive item tokens that match with at most `substitutions` mismatches.

    Any shorter item is treated as a single window, with the allowed substitutions scaled proportionally and rounded
    down. A token is a match of `token_pattern` in the lowercased text: by default an alphanumeric sequence, or one
    character of an unspaced script. Masks that could miss a full-window overlap raise `ModelError`.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    token_pattern: str = (
        rf"(?:[a-z0-9]++|[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]"
    )

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= MAX_WINDOW:
            raise ModelError(
                f"A window has at most {MAX_WINDOW} tokens, and more than it has substitutions."
            )
        if not self._misses_nothing(self._sliding_masks(self.window), self.window):
            raise ModelError(
                f"These masks miss some windows with {self.substitutions} substitutions."
            )

    def tokens(self) -> Column:
        """Tokenize the `text` column."""
        return regexp_extract_all(lower("text"), lit(self.token_pattern), 0).alias(
            "tokens"
        )

    def tolerance(self, size: int) -> int:
        """Return the number of substitutions allowed in a window of `size` tokens."""
        return size * self.substitutions // self.window

    def changes(self, size: int) -> list[int]:
        """Return every combination of `tolerance(size)` substituted positions, as bitmasks."""
        return [
            sum(1 << i for i in positions)
            for positions in combinations(range(size), self.tolerance(size))
        ]

    def placements(self, size: int) -> list[dict[str, int]]:
        """Return the `mask` and `shift` pairs used to hash a window of `size` tokens.

        Any allowed set of substitutions leaves at least one placement unaffected. If the configured masks cannot
        guarantee this, the window is split into `tolerance(size) + 2` blocks and each mask selects two of them.
        With no substitutions allowed, that is the whole window.
        """
        placed_masks = self._sliding_masks(size)
        if not self._misses_nothing(placed_masks, size):
            n_blocks = min(self.tolerance(size) + 2, size)
            bounds = (1 << (size * i // n_blocks) for i in range(n_blocks + 1))
            blocks = [end - start for start, end in pairwise(bounds)]
            placed_masks = [
                sum(selected)
                for selected in combinations(blocks, n_blocks - self.tolerance(size))
            ]
        shifts = [(mask & -mask).bit_length() - 1 for mask in placed_masks]
        return [
            {"mask": mask >> shift, "shift": shift}
            for mask, shift in zip(placed_masks, shifts)
        ]

    def _sliding_masks(self, size: int) -> list[int]:
        return [
            int(mask[::-1], 2) << shift
            for mask in self.masks
            for shift in range(size - len(mask) + 1)
        ]

    def _misses_nothing(self, placed_masks: list[int], size: int) -> bool:
        return all(
            any(not mask & substituted for mask in placed_masks)
            for substituted in self.changes(size)
        )


def seed(position: str, span: int) -> Column:
    """Hash the `tokens` selected by the `mask` column, starting at `position`. `span` is the maximum mask length."""
    token_exprs = (
        f"if(mask & {1 << i}L = 0, NULL, get(tokens, {position} + {i}))"
        for i in range(span)
    )
    return expr(f"xxhash64(mask, {', '.join(token_exprs)}) AS seed")
