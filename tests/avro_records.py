"""Reference Avro binary encoder and decoder that follow the specification, one value at a time."""

import io
import struct


def encode_long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode_bytes(value: bytes | str) -> bytes:
    raw = value.encode() if isinstance(value, str) else value
    return encode_long(len(raw)) + raw


def encode_blocks(
    items: list[bytes], per_block: int = 1000, sized: bool = False
) -> bytes:
    encoded = b""
    for start in range(0, len(items), per_block):
        block = items[start : start + per_block]
        body = b"".join(block)
        encoded += (
            encode_long(-len(block)) + encode_bytes(body)
            if sized
            else encode_long(len(block)) + body
        )
    return encoded + b"\0"


def encode_name(first: bytes | str, second: str, age: int) -> bytes:
    return encode_bytes(first) + encode_bytes(second) + encode_long(age)


def encode_account(email=None, tier=0, tags=(), scores=(), **block_options) -> bytes:
    return b"".join(
        [
            encode_bytes("Holder"),
            b"\0" if email is None else b"\2" + encode_bytes(email),
            encode_long(tier),
            encode_blocks([encode_bytes(tag) for tag in tags], **block_options),
            encode_blocks(
                [encode_bytes(key) + struct.pack("<d", value) for key, value in scores],
                **block_options,
            ),
            encode_bytes("") + encode_long(-7),
            b"\x00\x01\xfe\xff",
            encode_bytes(b""),
        ]
    )


class ReferenceDecoder:
    """Sequential Avro decoder that raises ValueError on malformed input."""

    def __init__(self, payload: bytes | None):
        if payload is None:
            raise ValueError("no payload")
        self.stream = io.BytesIO(payload)

    def fixed(self, size: int) -> bytes:
        raw = self.stream.read(size)
        if len(raw) != size:
            raise ValueError("ends early")
        return raw

    def number(self, valid_range: range = range(-(2**63), 2**63)) -> int:
        zigzag = shift = 0
        while True:
            byte = self.fixed(1)[0]
            zigzag = zigzag | (byte & 0x7F) << shift
            shift = shift + 7
            if byte < 0x80:
                value = (zigzag >> 1) ^ -(zigzag & 1)
                if value not in valid_range:
                    raise ValueError("out of range")
                return value

    def integer(self) -> int:
        return self.number(range(-(2**31), 2**31))

    def text(self) -> str:
        return self.fixed(self.number()).decode()

    def items(self, read_item) -> list:
        values = []
        while count := self.number():
            if count < 0:
                self.number()
            values += [read_item() for _ in range(abs(count))]
        return values

    def finish(self, value):
        if self.stream.read():
            raise ValueError("bytes left over")
        return value


def decode_name(payload: bytes | None) -> tuple:
    reader = ReferenceDecoder(payload)
    return reader.finish((reader.text(), reader.text(), reader.integer()))


def decode_account(payload: bytes | None) -> tuple:
    reader = ReferenceDecoder(payload)
    holder = reader.text()
    email = reader.text() if reader.number(range(2)) else None
    tier = ["FREE", "PLUS", "PRO"][reader.number(range(3))]
    tags = reader.items(reader.text)
    scores = dict(
        reader.items(lambda: (reader.text(), *struct.unpack("<d", reader.fixed(8))))
    )
    keys = sorted(scores)
    remaining_fields = (
        reader.text(),
        reader.integer(),
        reader.fixed(4).hex(),
        reader.fixed(reader.number()).hex(),
    )
    return reader.finish(
        (
            holder,
            email,
            tier,
            tags,
            keys,
            [scores[key] for key in keys],
            *remaining_fields,
        )
    )
