"""Load a byte-level BPE vocabulary from a pretrained tokenizer file."""

import base64
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and the BPE merge rules.

    ``merges`` has a row ``(left id, right id, merged id, rank)`` for each mergeable pair; the
    lowest rank merges first. With ``whole_pieces``, a pre-tokenized piece that is already in the
    vocabulary is never split.
    """

    tokens: list[bytes]
    merges: np.ndarray
    whole_pieces: bool

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where each line holds a Base64 token and its rank."""
        lines = Path(path).read_bytes().splitlines()
        token_ids = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        merges = [
            (token_ids[token[:i]], token_ids[token[i:]], rank, rank)
            for token, rank in token_ids.items()
            for i in range(1, len(token))
            if token[:i] in token_ids and token[i:] in token_ids
        ]
        return cls(
            _order_tokens_by_id(token_ids),
            np.array(merges, np.int64).reshape(-1, 4),
            whole_pieces=True,
        )

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE JSON file from the ``tokenizers`` library.

        Special token strings in the input are treated as ordinary text.
        """
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or tokenizer.get("normalizer")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = model["vocab"]
        byte_decoder = _build_byte_decoder()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (token_ids[a], token_ids[b], token_ids[a + b], rank)
            for rank, (a, b) in enumerate(pairs)
        ]
        return cls(
            _order_tokens_by_id(
                {
                    bytes(map(byte_decoder.get, token)): token_id
                    for token, token_id in token_ids.items()
                }
            ),
            np.array(merges, np.int64).reshape(-1, 4),
            whole_pieces=model.get("ignore_merges", False),
        )


def _order_tokens_by_id(token_ids: dict[bytes, int]) -> list[bytes]:
    tokens_by_id = {token_id: token for token, token_id in token_ids.items()}
    return [
        tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)
    ]


def _build_byte_decoder() -> dict[str, int]:
    """Map the characters used in tokenizer files back to bytes.

    Printable bytes other than space represent themselves. The rest use code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return printable | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }
