"""Unidirectional LSTM over a batch of windows in ONNX Runtime, whose gate activations are twice as fast as NumPy's."""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_FLOAT, _WHOLE_NUMBER = 1, 2
_GATES = ("admit", "keep", "show", "offer")
_INPUTS = (*(f"entered_{gate}" for gate in _GATES), "hidden", "cell")
_OUTPUTS = ("scores", "new_hidden", "new_cell")

# Graph nodes for one time step, as (operator type, inputs, outputs, attributes).
# `admit`, `keep`, `show` and `offer` are the input, forget, output and cell candidate gates.
# Each gate has its own matrix multiplication, since splitting a fused result would require a copy.
_STEP_NODES = [
    *(
        ("Gemm", f"hidden recurrent_{gate} entered_{gate}", f"to_{gate}", {})
        for gate in _GATES
    ),
    ("Sigmoid", "to_admit", "admit", {}),
    ("Sigmoid", "to_keep", "keep", {}),
    ("Sigmoid", "to_show", "show", {}),
    ("Tanh", "to_offer", "offer", {}),
    ("Mul", "keep cell", "kept", {}),
    ("Mul", "admit offer", "admitted", {}),
    ("Add", "kept admitted", "new_cell", {}),
    ("Tanh", "new_cell", "shown", {}),
    ("Mul", "show shown", "new_hidden", {}),
    ("Gemm", "output new_hidden", "scores", {"transB": 1}),
]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number: int, *values: int | str | bytes) -> bytes:
    """Encode a protobuf field using its field number from `onnx.proto`."""
    encoded = b""
    for value in (
        value.encode() if isinstance(value, str) else value for value in values
    ):
        if isinstance(value, int):
            encoded += _encode_varint(8 * field_number) + _encode_varint(value)
        else:
            encoded += (
                _encode_varint(8 * field_number + 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


def _encode_node(
    op_type: str, inputs: str, outputs: str, attributes: dict[str, int]
) -> bytes:
    encoded_attributes = (
        _encode_field(1, name)
        + _encode_field(3, value)
        + _encode_field(20, _WHOLE_NUMBER)
        for name, value in attributes.items()
    )
    return (
        _encode_field(1, *inputs.split())
        + _encode_field(2, *outputs.split())
        + _encode_field(4, op_type)
        + _encode_field(5, *encoded_attributes)
    )


def _encode_value_info(name: str) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, _FLOAT))
    )


def _encode_initializer(name: str, values: np.ndarray) -> bytes:
    return (
        _encode_field(1, *values.shape)
        + _encode_field(2, _FLOAT)
        + _encode_field(8, name)
        + _encode_field(9, values.astype("<f4").tobytes())
    )


@lru_cache(maxsize=2)
def _create_session(*constants: bytes):
    """Create a session for one time step with constant weights, so the runtime prepacks them only once."""
    # Unless disabled before import, the runtime writes telemetry to the home directory and uploads it.
    os.environ.setdefault("ORT_DISABLE_TELEMETRY", "1")
    import onnxruntime

    graph = (
        _encode_field(1, *(_encode_node(*node) for node in _STEP_NODES))
        + _encode_field(2, "step")
        + _encode_field(5, *constants)
    )
    graph += _encode_field(11, *map(_encode_value_info, _INPUTS)) + _encode_field(
        12, *map(_encode_value_info, _OUTPUTS)
    )
    ir_version = _encode_field(1, 8)
    opset_import = _encode_field(8, _encode_field(2, 17))
    options = onnxruntime.SessionOptions()
    # Spark already runs a task on every core.
    options.intra_op_num_threads = 1
    model = ir_version + opset_import + _encode_field(7, graph)
    return onnxruntime.InferenceSession(model, options, ["CPUExecutionProvider"])


def step_scores(
    symbols: np.ndarray,
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    output_weights: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield scores of shape (tags, windows) for each row of `symbols`. Every step overwrites the same array."""
    hidden_size = len(recurrent_weights)
    num_windows = symbols.shape[1]
    # Double the pre-activations to express the shifted tanh gates as sigmoids: (1 + tanh(x)) / 2 = sigmoid(2x).
    gate_scale = np.repeat([2, 2, 2, 1], hidden_size)
    input_lookup = np.array(
        np.hsplit(input_weights * gate_scale, len(_GATES)), np.float32
    )
    weights_by_gate = zip(
        _GATES, np.hsplit(recurrent_weights * gate_scale, len(_GATES)), strict=True
    )
    session = _create_session(
        *(
            _encode_initializer(f"recurrent_{gate}", weights)
            for gate, weights in weights_by_gate
        ),
        _encode_initializer("output", output_weights.T),
    )

    gate_inputs, (hidden, cell) = (
        np.zeros((num_buffers, num_windows, hidden_size), np.float32)
        for num_buffers in (len(_GATES), 2)
    )
    scores = np.zeros((output_weights.shape[1], num_windows), np.float32)
    binding = session.io_binding()
    # Each new state depends on every operator that reads the old one, so it is safe to update in place.
    for bind, names, buffers in (
        (binding.bind_input, _INPUTS, gate_inputs),
        (binding.bind_output, _OUTPUTS, [scores]),
    ):
        for name, array in zip(names, (*buffers, hidden, cell), strict=True):
            bind(name, "cpu", 0, np.float32, array.shape, array.ctypes.data)
    for row in symbols:
        input_lookup.take(row, axis=1, out=gate_inputs, mode="clip")
        session.run_with_iobinding(binding)
        yield scores
