"""Load byte-level BPE tokenizers from `tokenizers` JSON files and pre-tokenize text according to their config."""

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import zip_longest
from pathlib import Path

import regex
from tokenizers import Tokenizer

# Tokenizers must be small enough to broadcast. The largest published ones are half this size.
MAX_FILE_BYTES = 64 << 20

# The split pattern used by the ByteLevel pre-tokenizer unless `use_regex` is false.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabularies map visible Latin-1 bytes to themselves and all other bytes to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_UNICODE_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_UNICODE)}


def read_tokenizer(path: str) -> dict:
    """Load a tokenizer's lookup tables as plain values for broadcasting. Raise ValueError for unsupported features."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    decoder = config["decoder"]
    added_tokens = config["added_tokens"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip", "normalized")
        if any(t[name] for t in added_tokens)
    ]
    if (
        unsupported
        or model["type"] != "BPE"
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer {unsupported}"
        )

    vocab = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    front_end = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
    PreTokenizer(front_end, special_ids)
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    id_to_bytes = {
        token_id: _token_to_bytes(token) if decoder else token.encode()
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return {
        "front_end": front_end,
        "special_ids": special_ids,
        "byte_ids": [vocab[char] for char in _BYTE_TO_UNICODE],
        "last_byte_ids": [
            vocab[char + (model["end_of_word_suffix"] or "")]
            for char in _BYTE_TO_UNICODE
        ],
        "ranks": {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        "merged_ids": [vocab[left + right] for left, right in merges],
        "spellings": [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))],
        # Without a decoder, tokens are decoded as their raw vocabulary strings joined by spaces.
        "separator": b"" if decoder else b" ",
    }


class PreTokenizer:
    """Normalizes text and splits it into pre-tokens, the units within which BPE merges apply."""

    def __init__(self, front_end: dict, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(front_end["normalizer"], "normalizers")
        ]
        self._piece = regex.compile(
            _get_pre_tokenizer_pattern(
                _get_steps(front_end["pre_tokenizer"], "pretokenizers")
            )
        )
        empty_model_config = front_end | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        self._library = Tokenizer.from_str(json.dumps(empty_model_config))
        self._settled = set()

    def split(self, text: str) -> Iterator[tuple[list[str], str | None]]:
        """Split text into (pre-tokens, following special token) pairs. The last pair's special token is None."""
        parts = self._special.split(text)
        return zip_longest(map(self._pieces, parts[::2]), parts[1::2])

    def _pieces(self, text: str) -> list[str]:
        if self._has_recent_letters(text):
            normalizer = self._library.normalizer
            pre_tokenizer = self._library.pre_tokenizer
            pre_tokens = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            return [_token_to_bytes(pre_token).decode() for pre_token, _ in pre_tokens]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._piece.findall(text, concurrent=False)

    def _has_recent_letters(self, text: str) -> bool:
        """Return whether the text contains a letter, mark or digit added after Unicode 3.2.

        The category, lowercasing and composition of these characters depend on the Unicode version. The
        `tokenizers` library is the reference implementation, so these rare texts fall back to it.
        """
        if text.isascii() or self._settled.issuperset(text):
            return False
        for char in set(text) - self._settled:
            if (
                unicodedata.ucd_3_2_0.category(char) != "Cn"
                or unicodedata.category(char)[0] in "PS"
            ):
                self._settled.add(char)
        return not self._settled.issuperset(text)


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_UNICODE_TO_BYTE.__getitem__, token))


def _get_steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # `tokenizers` lowercases each character independently, so a capital sigma never becomes a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                regex.compile(pattern).sub,
                content.replace("\\", r"\\"),
                concurrent=False,
            )
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
