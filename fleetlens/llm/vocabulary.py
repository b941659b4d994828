"""Byte-pair encoding (BPE) vocabulary with end-of-word suffixes, loaded from a tokenizer file."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Preprocessing that supported tokenizers declare: NFC, lowercasing and whitespace removal.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

# Printable Latin characters, which are already NFC-normalized and stable across Unicode versions.
LATIN_ONLY = r"^[\x21-\x7e\xa1-\x{17f}]*$"


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merges stored as arrays. The index of a merge is its rank."""

    tokens: list[str]
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file, raising `ValueError` if the tokenizer is unsupported."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends"
            )
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_ids).items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        byte_chars = _bytes_to_unicode()
        return cls(
            tokens=[
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            ],
            special_ids=special_ids,
            byte_ids=np.array([vocab[char] for char in byte_chars], np.int32),
            last_byte_ids=np.array(
                [vocab[char + suffix] for char in byte_chars], np.int32
            ),
            merges=np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
            ),
        )

    def word_splitter(self) -> Callable[[str, bool], list[str]]:
        """Return a function that splits text into words, given whether it matches `LATIN_ONLY`.

        Special tokens are preserved. Non-Latin text is delegated to the `tokenizers` library, which
        defines the file format, because casing and character classes vary by Unicode version.
        """
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)
        find_latin_words = regex.compile(WORD_PATTERN).findall
        special_token_re = regex.compile(
            r"(\L<tokens>)", tokens=list(self.special_ids) or [" "]
        )

        def pre_tokenize(text: str, is_latin: bool) -> list[str]:
            if is_latin and (lowercased := text.lower()).isalpha():
                return [lowercased]
            words = []
            for part in special_token_re.split(text):
                if part in self.special_ids:
                    words.append(part)
                elif is_latin:
                    words += find_latin_words(part.lower())
                else:
                    words_with_offsets = splitter.pre_tokenize_str(
                        normalizer.normalize_str(part)
                    )
                    words += [word for word, _ in words_with_offsets]
            return words

        return pre_tokenize


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    normalizer_steps = (spec["normalizer"] or {}).get("normalizers", [])
    pre_tokenizer_steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and [step["type"] for step in normalizer_steps] == _NORMALIZERS
        and [step["type"] for step in pre_tokenizer_steps] == ["Split", "ByteLevel"]
        and pre_tokenizer_steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not any(
            regex.fullmatch(WORD_PATTERN, tok["content"])
            for tok in spec["added_tokens"]
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, otherwise to one from U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(placeholders) for c in chars]
