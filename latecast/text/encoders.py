"""Text encoders that run inside Spark tasks. Each is serialized to the executors and loads its model there."""

import re
import unicodedata
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np

from latecast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

EMBEDDING_DIM = 768
MAX_TOKENS = 512
BATCH_SIZE = 64


class TextEncoder(Protocol):
    """Language model interface used by the text jobs. Implementations must be picklable."""

    name: str
    width: int
    window: int

    def tokenize(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token IDs of each text, without truncation."""

    def encode(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        """Return a vector of length ``width`` for each sequence of at most ``window`` tokens."""


def embed_texts(
    encoder: TextEncoder,
    texts: Sequence[str],
    batch_size: int = BATCH_SIZE,
    whole_text: bool = True,
) -> np.ndarray:
    """Return one embedding per text.

    A text longer than the encoder's window is split into windows, whose vectors are averaged, weighted by length.
    If ``whole_text`` is false, only the first window is used. Windows are batched by length to minimize padding.
    """
    chunks = []
    for text_index, tokens in enumerate(encoder.tokenize(texts)):
        length = len(tokens) if whole_text else min(len(tokens), encoder.window)
        for start in range(0, max(length, 1), encoder.window):
            window = tokens[start : start + encoder.window]
            chunks.append((text_index, len(window) / length if length else 1.0, window))
    chunks.sort(key=lambda chunk: len(chunk[2]))

    vectors = np.zeros((len(texts), encoder.width), dtype=np.float32)
    for batch_start in range(0, len(chunks), batch_size):
        text_indices, weights, windows = zip(
            *chunks[batch_start : batch_start + batch_size]
        )
        encoded = encoder.encode(windows)
        if encoded.shape != (len(windows), encoder.width):
            raise ValueError(
                f"{encoder.name} gave shape {encoded.shape}, not {(len(windows), encoder.width)}"
            )
        for text_index, weight, vector in zip(text_indices, weights, encoded):
            vectors[text_index] += weight * vector
    return vectors


@dataclass
class HashingEncoder:
    """A deterministic fallback encoder that needs no model weights: an L2-normalized bag of hashed words and symbols.

    It captures word occurrence, not semantics. Index 0 is always set, so empty text also gets a nonzero vector.
    """

    name: str = "hashed-words"
    width: int = EMBEDDING_DIM
    window: int = MAX_TOKENS

    def tokenize(self, texts: Sequence[str]) -> list[list[int]]:
        split_words = re.compile(r"\w+|[^\w\s]").findall
        return [
            [
                zlib.crc32(word.encode())
                for word in split_words(unicodedata.normalize("NFC", text).casefold())
            ]
            for text in texts
        ]

    def encode(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        vectors = np.zeros((len(windows), self.width))
        vectors[:, 0] = 1
        row_indices = np.repeat(
            np.arange(len(windows)), [len(window) for window in windows]
        )
        tokens = np.fromiter(
            (token for window in windows for token in window), dtype=np.int64
        )
        np.add.at(
            vectors,
            (row_indices, 1 + (tokens >> 1) % (self.width - 1)),
            2 * (tokens & 1) - 1,
        )
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class OnnxEncoder:
    """Encode text as the first-token (CLS) embedding of a pretrained BERT-style model exported to ONNX.

    The model and tokenizer files must be readable on the executors, for example via ``spark-submit --files``.
    The model's first output must be its last hidden state. Requires the ``text`` extra.
    """

    model_path: str
    tokenizer_path: str
    name: str = "onnx-first-token"
    width: int = EMBEDDING_DIM
    max_tokens: int = MAX_TOKENS
    start_token: str = "[CLS]"
    end_token: str = "[SEP]"
    threads: int = 1

    @property
    def window(self) -> int:
        return self.max_tokens - 2

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        return onnxruntime.InferenceSession(self.model_path, options)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def tokenize(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch(
                list(texts), add_special_tokens=False
            )
        ]

    def encode(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        start_id, end_id = map(
            self._tokenizer.token_to_id, (self.start_token, self.end_token)
        )
        input_ids = np.zeros((len(windows), max(map(len, windows)) + 2), dtype=np.int64)
        attention_mask = np.zeros_like(input_ids)
        for row, window in enumerate(windows):
            input_ids[row, : len(window) + 2] = [start_id, *window, end_id]
            attention_mask[row, : len(window) + 2] = 1
        inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask,
            "token_type_ids": np.zeros_like(input_ids),
        }
        hidden_state = self._model.run(
            None, {spec.name: inputs[spec.name] for spec in self._model.get_inputs()}
        )[0]
        return hidden_state[:, 0]
