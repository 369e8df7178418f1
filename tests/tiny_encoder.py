"""A toy ONNX language model whose outputs are simple enough to compute by hand.

The hidden state at each position is the sum of the unmasked word vectors from that position to the end of the input.
"""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

VOCABULARY = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "parcel", "late", "fine"]
WORD_VECTORS = (
    np.arange(1, 1 + 3 * len(VOCABULARY), dtype=np.float32).reshape(-1, 3) ** 2
)

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: int
) -> tuple[int, bytes]:
    attribute_fields = (
        (5, _encode_message((1, name), (3, value), (20, 2)))
        for name, value in attributes.items()
    )
    return 1, _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def _encode_initializer(name: str, values: np.ndarray) -> tuple[int, bytes]:
    data_type = _FLOAT if values.dtype == np.float32 else _INT64
    return 5, _encode_message(
        *((1, dim) for dim in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes())
    )


def _encode_value_info(name: str, elem_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
    )


def write_tiny_encoder(folder: Path) -> tuple[str, str]:
    """Write the model and its tokenizer to `folder` and return their paths."""
    graph = _encode_message(
        _encode_node("Gather", ["word_vectors", "input_ids"], "words"),
        _encode_node("Gather", ["off_and_on", "attention_mask"], "mask"),
        _encode_node("Mul", ["words", "mask"], "unmasked"),
        _encode_node("CumSum", ["unmasked", "position_axis"], "hidden", reverse=1),
        (2, "tiny"),
        _encode_initializer("word_vectors", WORD_VECTORS),
        _encode_initializer("off_and_on", np.array([[0], [1]], dtype=np.float32)),
        _encode_initializer("position_axis", np.array(1, dtype=np.int64)),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("hidden", _FLOAT)),
    )
    (folder / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 14))))
    )

    tokenizer = Tokenizer(
        models.WordLevel(
            {token: i for i, token in enumerate(VOCABULARY)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(folder / "tokenizer.json"))
    return str(folder / "model.onnx"), str(folder / "tokenizer.json")
