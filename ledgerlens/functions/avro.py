"""Bare Avro datums for flat records of ints, doubles and strings.

A record layout is a list of (field, type) with type one of ``int``, ``int?``,
``double``, ``double?`` and ``string``; ``?`` marks the union ``[type, "null"]`` with
the value as branch 0 and null as branch 1. The binary form follows the public Avro
specification: ints are zigzag varints, doubles are 8 bytes little-endian, strings are
a varint byte length followed by UTF-8 bytes, a union writes its branch index first.
Datums are bare: no container header, no schema id, no prefix.

Encoding is built from Spark SQL expressions (JVM side, no Python), so it runs in the
same stage as the query that feeds it. Decoding runs as an Arrow-batched UDF, which reads
each field of all payloads of a batch at once.

When the cluster ships the ``spark-avro`` package, ``pyspark.sql.avro.functions`` can
replace the encoder; the decoder is still needed where malformed payloads must be set
aside by the strict rules below (trailing bytes, 32-bit ints, valid UTF-8).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import JIT_METHOD_LIMIT, METHOD_LIMIT_KEY

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

Layout = Sequence[tuple[str, str]]


# ---------------------------------------------------------------- encoding (Spark SQL)


# Every byte value 0..255 in order: byte b is the one-byte slice at position b + 1.
_ALL_BYTES = bytes(range(256))
_EMPTY = bytearray()


def _byte(b: Column) -> Column:
    """A one-byte BINARY holding ``b`` (0..255)."""
    return F.substring(F.lit(bytearray(_ALL_BYTES)), (b + 1).cast("int"), F.lit(1))


def _varint(z: Column, max_bytes: int) -> Column:
    """The unsigned varint of ``z`` (a non-negative bigint column) as BINARY. Most are lengths
    of short texts, which take one byte and no joining of pieces."""
    pieces = []
    for k in range(max_bytes):
        rest = F.shiftright(z, 7 * k)
        more = F.shiftright(z, 7 * (k + 1)) != 0
        piece = _byte(F.when(more, rest.bitwiseAND(0x7F).bitwiseOR(0x80)).otherwise(rest.bitwiseAND(0x7F)))
        pieces.append(piece if k == 0 else F.when(rest != 0, piece).otherwise(F.lit(_EMPTY)))
    return F.when(z < 0x80, _byte(z)).otherwise(F.concat(*pieces))


def _little_endian(bits: Column) -> Column:
    """The 8 bytes of a bigint in little-endian order: the bytes are swapped with fixed
    shifts, then written out once."""
    swapped = None
    for k in range(8):
        piece = F.shiftleft(F.shiftright(bits, 8 * k).bitwiseAND(0xFF), 8 * (7 - k))
        swapped = piece if swapped is None else swapped.bitwiseOR(piece)
    return F.unhex(F.lpad(F.hex(swapped), 16, "0"))


def zigzag(c: Column) -> Column:
    """Zigzag form of a 32-bit int value, as a non-negative bigint."""
    v = c.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def double_bits(c: Column) -> Column:
    """The IEEE 754 bits of a double as a bigint, NaN as 0x7ff8000000000000.

    Pure arithmetic on built-in functions (so it compiles with the rest of the stage):
    the exponent from log2, corrected by exact powers of two; the mantissa by exact
    scaling; subnormals scaled in two exact steps.
    """
    x = c.cast("double")
    a = F.abs(x)
    negative = (x < 0) | ((x == 0) & (x.cast("string") == "-0.0"))
    sign = F.when(negative, F.lit(-(2**63))).otherwise(F.lit(0)).cast("bigint")
    e0 = F.floor(F.log2(a)).cast("int")
    up = F.when(a >= F.pow(F.lit(2.0), e0 + 1), 1).otherwise(0)
    down = F.when(a < F.pow(F.lit(2.0), e0), 1).otherwise(0)
    e = e0 + up - down
    normal_mantissa = ((a / F.pow(F.lit(2.0), e) - 1.0) * F.lit(float(2**52))).cast("bigint")
    normal = F.shiftleft((e + 1023).cast("bigint"), 52).bitwiseOR(normal_mantissa)
    subnormal = (a * F.lit(2.0**1022) * F.lit(float(2**52))).cast("bigint")
    magnitude = (
        F.when(a == 0, F.lit(0).cast("bigint"))
        .when(a == float("inf"), F.lit(0x7FF0000000000000))
        .when(a < F.lit(2.0**-1022), subnormal)
        .otherwise(normal)
    )
    return F.when(F.isnan(x), F.lit(0x7FF8000000000000)).otherwise(sign.bitwiseOR(magnitude))


def encodable(layout: Layout) -> Column:
    """True when a row fits the layout: ints within 32 bits, plain strings not null."""
    checks = []
    for name, avro_type in layout:
        c = F.col(name)
        if avro_type.rstrip("?") == "int":
            checks.append(c.isNull() | c.between(INT32_MIN, INT32_MAX))
        if not avro_type.endswith("?"):
            checks.append(c.isNotNull())
    out = F.lit(True)
    for chk in checks:
        out = out & F.coalesce(chk, F.lit(False))
    return out


def with_encoded(df: DataFrame, layout: Layout, keep: Sequence[str] = (), out: str = "value") -> DataFrame:
    """``keep`` columns plus ``out``: the bare Avro datum of each row as BINARY, null
    when the row is not encodable.

    Three projections: numbers first (zigzag ints and lengths, IEEE bits, UTF-8 bytes),
    then the bytes of each field, then one concatenation. Each value is computed once,
    and every projection stays small enough to compile. Fused into one method they would
    not, so the session is set to run stages with such large methods unfused.
    """
    settings = df.sparkSession.conf
    if int(settings.get(METHOD_LIMIT_KEY)) > JIT_METHOD_LIMIT:
        settings.set(METHOD_LIMIT_KEY, JIT_METHOD_LIMIT)
    keep = list(keep)
    first = []
    for i, (name, avro_type) in enumerate(layout):
        c = F.col(name)
        base = avro_type.rstrip("?")
        first.append(c.isNull().alias(f"_n{i}"))
        if base == "int":
            first.append(zigzag(c).alias(f"_z{i}"))
        elif base == "double":
            first.append(double_bits(c).alias(f"_b{i}"))
        elif base == "string":
            first.append(F.encode(c, "UTF-8").alias(f"_s{i}"))
        else:
            raise ValueError(f"unsupported Avro type {avro_type!r}")
    staged = df.select(*keep, encodable(layout).alias("_ok"), *first)
    second = []
    for i, (_name, avro_type) in enumerate(layout):
        base = avro_type.rstrip("?")
        if base == "int":
            body = _varint(F.col(f"_z{i}"), 5)
        elif base == "double":
            body = _little_endian(F.col(f"_b{i}"))
        else:
            data = F.col(f"_s{i}")
            body = F.concat(_varint(zigzag(F.octet_length(data)), 5), data)
        if avro_type.endswith("?"):
            body = F.when(F.col(f"_n{i}"), F.lit(bytearray(b"\x02"))).otherwise(F.concat(F.lit(bytearray(b"\x00")), body))
        second.append(body.alias(f"_h{i}"))
    pieces = staged.select(*keep, "_ok", *second)
    value = F.when(F.col("_ok"), F.concat(*[F.col(f"_h{i}") for i in range(len(layout))]))
    return pieces.select(*keep, value.alias(out))


# ---------------------------------------------------------------- decoding (per batch)


class _Payloads:
    """A batch of payloads read in step, one field of all of them at a time.

    ``ok`` turns false for a payload that breaks the format; it is then read no further.
    Methods take the mask of the payloads to read from, and leave the others where they are.
    """

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[payloads.offset : payloads.offset + len(payloads) + 1]
        self.data = np.r_[np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.ok = payloads.is_valid().to_numpy(zero_copy_only=False).copy()

    def ints(self, here: np.ndarray) -> np.ndarray:
        """Zigzag varints of at most five bytes and 32 bits."""
        found, more = np.zeros(len(here), np.int64), here & self.ok
        for shift in range(0, 35, 7):
            self.ok &= ~more | (self.at < self.end)
            more &= self.ok
            byte = np.where(more, self.data[np.where(more, self.at, 0)], 0).astype(np.int64)
            found |= (byte & 0x7F) << shift
            self.at += more
            more &= byte >= 0x80
        self.ok &= ~more & (found >> 32 == 0)
        return (found >> 1) ^ -(found & 1)

    def doubles(self, here: np.ndarray) -> np.ndarray:
        self.ok &= ~here | (self.at + 8 <= self.end)
        here = here & self.ok
        found = self.data[np.where(here, self.at, 0)[:, None] + np.arange(8)].view("<f8")[:, 0]
        self.at += 8 * here
        return found

    def texts(self, here: np.ndarray) -> pa.Array:
        lengths = self.ints(here)
        self.ok &= ~here | ((lengths >= 0) & (self.at + lengths <= self.end))
        lengths = np.where(here & self.ok, lengths, 0)
        offsets = np.r_[0, np.cumsum(lengths)]
        data = self.data[np.repeat(self.at - offsets[:-1], lengths) + np.arange(offsets[-1])]
        self.at += lengths
        self.ok &= ~_not_utf8(data, offsets)
        return pa.LargeStringArray.from_buffers(len(here), pa.py_buffer(offsets), pa.py_buffer(data))


def _not_utf8(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which of the texts that lie one after another in ``data`` are not UTF-8."""
    bad = np.zeros(len(offsets) - 1, bool)
    if not (data >= 0x80).any():
        return bad
    # Bytes that belong to no character become lone surrogates, which UTF-8 can't hold.
    text = data.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass")
    chars = np.frombuffer(text, np.uint32)
    stray = (chars >= 0xDC80) & (chars <= 0xDCFF)
    widths = np.where(stray, 1, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000))
    ends = np.cumsum(widths)
    owner = np.searchsorted(offsets, ends - widths, "right") - 1
    bad[owner[stray | (ends > offsets[owner + 1])]] = True
    filled = np.flatnonzero(np.diff(offsets))
    bad[filled[data[offsets[filled]] & 0xC0 == 0x80]] = True  # begins inside a character
    return bad


def decoded_type(layout: Layout) -> T.StructType:
    """Struct of the decoded fields plus ``valid``."""
    spark_type = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}
    fields = [T.StructField("valid", T.BooleanType())]
    fields += [T.StructField(name, spark_type[t.rstrip("?")]) for name, t in layout]
    return T.StructType(fields)


def decode_array(payloads: pa.Array, layout: Layout) -> pa.StructArray:
    """The struct of each payload: ``valid`` and the fields, which are null unless it is exactly one complete datum."""
    batch = _Payloads(payloads)
    columns = []
    for _name, avro_type in layout:
        here = batch.ok.copy()
        if avro_type.endswith("?"):
            branch = batch.ints(here)
            batch.ok &= (branch == 0) | (branch == 1)
            here = batch.ok & (branch == 0)
        base = avro_type.rstrip("?")
        if base == "int":
            column = pa.array(batch.ints(here).astype(np.int32))
        elif base == "double":
            column = pa.array(batch.doubles(here))
        else:
            column = batch.texts(here)
        columns.append((here, column))
    valid = batch.ok & (batch.at == batch.end)
    fields = [pc.if_else(pa.array(valid & here), column, pa.scalar(None, column.type)) for here, column in columns]
    fields = [field.cast(pa.string()) if field.type == pa.large_string() else field for field in fields]
    return pa.StructArray.from_arrays([pa.array(valid), *fields], names=["valid", *(name for name, _ in layout)])


def decoder(layout: Layout):
    """An Arrow UDF: BINARY payload -> struct(valid, fields...).

    ``valid`` is false for null payloads and for anything that is not exactly one
    complete datum of ``layout``; the fields are then null. NaN stays NaN.
    """
    layout = list(layout)

    def run(payloads: pa.Array) -> pa.Array:
        return decode_array(payloads, layout)

    # Marked nondeterministic only so the optimizer never copies the decode into a
    # pushed-down filter, which would run it twice.
    return F.arrow_udf(run, decoded_type(layout)).asNondeterministic()


def decode(c: Column, layout: Layout) -> Column:
    """The decoded struct of a payload column (see :func:`decoder`)."""
    return decoder(layout)(c)


# Python workers receive this module by value, so they need not find it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
