"""Text quality signals that distinguish prose from menus, spam and repetition in any space-delimited language."""

import string

import numpy as np

from tillguard.llm.texts import TextBlock, make_byte_mask, chain

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MASKS = {
    f"{name}_share": make_byte_mask(byte_values)
    for name, byte_values in _BYTE_CLASSES.items()
}
_LETTER_MASK = make_byte_mask(
    string.ascii_letters.encode() + _BYTE_CLASSES["non_ascii"]
)
_SENTENCE_END_MASK = make_byte_mask(b'.!?"')
_NON_NEWLINE_MASK = ~make_byte_mask(b"\r\n")

SIGNALS = (
    *_BYTE_CLASS_MASKS,
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "non_letter_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "line_length",
    "finished_line_share",
    "repeated_line_share",
)


def compute_signals(block: TextBlock) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per name in ``SIGNALS``. Empty texts get zeros."""

    def sum_by_text(values: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(block))

    def count_duplicates(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Count items that repeat an earlier one in the same text. Sorted keys stay aligned with ``text_idx``."""
        keys = np.sort((text_idx.astype(np.uint64) << 44) | (hashes >> 20))
        return sum_by_text(keys[1:] == keys[:-1], text_idx[1:])

    words = block.spans()
    lines = block.spans(_NON_NEWLINE_MASK)
    codes = block.codes
    word_text_idx = words.owners()
    line_text_idx = lines.owners()
    n_bytes, n_words, n_lines = (
        np.maximum(n, 1)
        for n in (np.diff(block.offsets) - 1, words.counts, lines.counts)
    )
    hashes = block.lowered().hashes(words.starts, words.lengths)
    in_same_text = word_text_idx[2:] == word_text_idx[:-2]
    trigrams = chain(chain(hashes[:-2], hashes[1:-1]), hashes[2:])[in_same_text]
    signals = {
        name: np.add.reduceat(block.mapped(mask), block.offsets[:-1], dtype=np.int32)
        / n_bytes
        for name, mask in _BYTE_CLASS_MASKS.items()
    }
    signals |= {
        "words": words.counts,
        "word_length": sum_by_text(words.lengths, word_text_idx) / n_words,
        "short_word_share": sum_by_text(words.lengths <= 3, word_text_idx) / n_words,
        "long_word_share": sum_by_text(words.lengths >= 20, word_text_idx) / n_words,
        "non_letter_word_share": sum_by_text(
            ~_LETTER_MASK[codes[words.starts]], word_text_idx
        )
        / n_words,
        "stutter_share": sum_by_text(
            (hashes[1:] == hashes[:-1]) & (word_text_idx[1:] == word_text_idx[:-1]),
            word_text_idx[1:],
        )
        / n_words,
        "repeated_word_share": count_duplicates(hashes, word_text_idx) / n_words,
        "repeated_trigram_share": count_duplicates(
            trigrams, word_text_idx[2:][in_same_text]
        )
        / n_words,
        "line_length": sum_by_text(lines.lengths, line_text_idx) / n_lines,
        "finished_line_share": sum_by_text(
            _SENTENCE_END_MASK[codes[lines.starts + lines.lengths - 1]], line_text_idx
        )
        / n_lines,
        "repeated_line_share": count_duplicates(
            block.hashes(lines.starts, lines.lengths), line_text_idx
        )
        / n_lines,
    }
    return np.column_stack([signals[name] for name in SIGNALS])
