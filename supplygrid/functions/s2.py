"""S2 cell ids of latitude/longitude points, computed with Spark column expressions.

A cell id is 64 bits: three bits of cube face, two bits per level along the face's
Hilbert curve, then a single 1 bit that marks the level.  Spark has no unsigned
64-bit type, so ids travel as signed ``bigint`` with the same bits (faces 4 and 5
come out negative) and are rendered as unsigned decimal text only for output.

The Hilbert walk needs the orientation produced by the level above.  Four levels
are resolved per projection step through a lookup table composed from the
one-level S2 rule, so level 15 takes four steps.  Keeping the steps as separate
projections keeps every step inside whole-stage code generation; nesting them in
one expression would repeat each step twice per level.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVEL = 30

# Hilbert curve tables of the S2 geometry (public definition):
# position of sub-cell (i_bit, j_bit) for each of the four orientations ...
IJ_TO_POS = [
    [0, 1, 3, 2],  # canonical order
    [0, 3, 1, 2],  # axes swapped
    [2, 3, 1, 0],  # bits inverted
    [2, 1, 3, 0],  # swapped and inverted
]
# ... and the orientation change caused by each position.
POS_TO_ORIENTATION = [1, 0, 0, 3]


def _step_table() -> list[int]:
    """Entry ``4*orientation + 2*i_bit + j_bit`` -> ``position << 2 | next orientation``."""
    table = []
    for orientation in range(4):
        for ij in range(4):
            pos = IJ_TO_POS[orientation][ij]
            table.append((pos << 2) | (orientation ^ POS_TO_ORIENTATION[pos]))
    return table


STEP_TABLE = _step_table()

# Levels handled by one projection step of the walk.
LEVELS_PER_STEP = 4


def _multi_step_table(levels: int) -> list[int]:
    """The one-level table composed ``levels`` times.

    Entry ``orientation << 2L | i_bits << L | j_bits`` (L = levels) ->
    ``positions << 2 | final orientation``, positions being 2L bits.
    """
    table = []
    for orientation in range(4):
        for i_bits in range(1 << levels):
            for j_bits in range(1 << levels):
                pos, o = 0, orientation
                for b in range(levels - 1, -1, -1):
                    e = STEP_TABLE[4 * o + 2 * ((i_bits >> b) & 1) + ((j_bits >> b) & 1)]
                    pos, o = (pos << 2) | (e >> 2), e & 3
                table.append((pos << 2) | o)
    return table


@functools.lru_cache(maxsize=None)
def _table_text(levels: int) -> str:
    return "array(" + ",".join(str(e) for e in _multi_step_table(levels)) + ")"


def _table_literal(levels: int) -> Column:
    """The composed table as one array literal (a single SQL expression)."""
    return F.expr(_table_text(levels))


def _signed64(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >= 1 << 63 else value


def _st_to_ij(u: Column) -> Column:
    """Quadratic uv -> st projection, then the 30-bit cell coordinate, clamped."""
    st = F.when(u >= 0, F.sqrt(1 + 3 * u) * 0.5).otherwise(1 - F.sqrt(1 - 3 * u) * 0.5)
    ij = F.floor(st * float(1 << MAX_LEVEL)).cast("bigint")
    return F.least(F.greatest(ij, F.lit(0).cast("bigint")), F.lit((1 << MAX_LEVEL) - 1).cast("bigint"))


def with_cell_id(df: DataFrame, lat: str, lng: str, out: str, level: int = 15) -> DataFrame:
    """Add ``out``: the level-``level`` S2 cell (signed bigint bits) of degrees
    ``lat``/``lng``; null where either coordinate is null.

    All steps go into one ``select`` whose columns refer to earlier columns of the
    same select by name; Spark resolves those as a chain of projections.
    """
    if not 0 <= level <= MAX_LEVEL:
        raise ValueError(f"S2 level must be 0..30, got {level}")
    p = f"__{out}_"

    def c(name: str) -> Column:
        return F.col(p + name)

    rad = math.pi / 180.0
    steps = [
        ("x", F.cos(F.col(lng) * rad) * F.cos(F.col(lat) * rad)),
        ("y", F.sin(F.col(lng) * rad) * F.cos(F.col(lat) * rad)),
        ("z", F.sin(F.col(lat) * rad)),
    ]
    x, y, z = c("x"), c("y"), c("z")
    ax, ay, az = F.abs(x), F.abs(y), F.abs(z)
    steps.append(("axis", F.when((ax > ay) & (ax > az), 0).when((ax <= ay) & (ay > az), 1).otherwise(2)))
    a = c("axis")
    negative = F.when(a == 0, x < 0).when(a == 1, y < 0).otherwise(z < 0)
    steps.append(("face", a + F.when(negative, 3).otherwise(0)))
    face = c("face")
    # u and v get their own step: the next one uses each of them three times.
    steps.append(("u", F.when(face == 0, y / x).when(face == 1, -x / y).when(face == 2, -x / z)
                  .when(face == 3, z / x).when(face == 4, z / y).otherwise(-y / z)))
    steps.append(("v", F.when(face == 0, z / x).when(face == 1, z / y).when(face == 2, -y / z)
                  .when(face == 3, y / x).when(face == 4, -x / y).otherwise(-x / z)))
    steps.append(("i", _st_to_ij(c("u"))))
    steps.append(("j", _st_to_ij(c("v"))))
    # Walk state: position so far (face first) shifted left by two, plus orientation.
    steps.append(("st0", face.cast("bigint") * 4 + F.pmod(face, F.lit(2)).cast("bigint")))
    top, remaining, k = MAX_LEVEL - 1, level, 0
    while remaining > 0:
        n = min(LEVELS_PER_STEP, remaining)
        low = top - n + 1
        mask = (1 << n) - 1
        state = c(f"st{k}")
        index = (
            F.shiftleft(state.bitwiseAND(3), 2 * n)
            + F.shiftleft(F.shiftright(c("i"), low).bitwiseAND(mask), n)
            + F.shiftright(c("j"), low).bitwiseAND(mask)
        )
        entry = F.element_at(_table_literal(n), (index + 1).cast("int")).cast("bigint")
        steps.append((f"st{k + 1}", F.shiftleft(F.shiftright(state, 2), 2 * n + 2) + entry))
        top, remaining, k = top - n, remaining - n, k + 1
    position = F.shiftright(c(f"st{k}"), 2)
    cell = F.shiftleft(F.shiftleft(position, 1) + 1, 2 * (MAX_LEVEL - level))
    cell = F.when(F.col(lat).isNotNull() & F.col(lng).isNotNull(), cell)
    keep = [col for col in df.columns if col != out]
    staged = df.select(*keep, *[expr.alias(p + name) for name, expr in steps])
    # The result leaves through a generator: a filter on it cannot be pushed back
    # through the steps, which would inline every step into the filter.
    return staged.select(*keep, F.inline(F.array(F.struct(cell.alias(out)))))


def cell_text(cell: Column) -> Column:
    """Signed bigint bits of a cell id -> unsigned decimal text."""
    return F.conv(F.hex(cell), 16, 10)


def cell_from_text(text: Column) -> Column:
    """Unsigned decimal text -> signed bigint bits; malformed text gives null."""
    digits = F.when(text.rlike(r"^[0-9]{1,20}$"), text)
    in_range = digits.cast("decimal(20,0)") <= F.lit(str(2**64 - 1)).cast("decimal(20,0)")
    return F.when(in_range, F.conv(digits, 10, -10).cast("bigint"))


def cell_token(cell: Column) -> Column:
    """Compact token: 16 lowercase hex digits, trailing zeros removed."""
    return F.regexp_replace(F.lower(F.lpad(F.hex(cell), 16, "0")), "0+$", "")


def cell_level_lsb(level: int) -> int:
    return 1 << (2 * (MAX_LEVEL - level))


def parent_cell(cell: Column, level: int) -> Column:
    """Ancestor at ``level``: clear the bits below it, then set its marker bit."""
    lsb = cell_level_lsb(level)
    keep = _signed64(~(2 * lsb - 1))
    return cell.bitwiseAND(F.lit(keep)).bitwiseOR(F.lit(_signed64(lsb)))


def unsigned_order(text: Column) -> Column:
    """Sort key that orders cell id text as an unsigned number."""
    return text.try_cast("decimal(20,0)")


def _inverse_table(levels: int) -> list[int]:
    """The composed walk backwards: entry ``orientation << 2L | positions`` ->
    ``i_bits << L+2 | j_bits << 2 | final orientation`` (L = levels)."""
    table = [0] * (4 << 2 * levels)
    for index, entry in enumerate(_multi_step_table(levels)):
        orientation, i_bits, j_bits = index >> 2 * levels, index >> levels & (1 << levels) - 1, index & (1 << levels) - 1
        table[orientation << 2 * levels | entry >> 2] = i_bits << levels + 2 | j_bits << 2 | entry & 3
    return table


def with_edge_neighbours(df: DataFrame, cell: str, out: str, level: int = 15) -> DataFrame:
    """Four rows for each row of ``df``, with ``out`` one of the cells of the same level that
    share a whole edge with ``cell`` (signed bits).  Levels up to 20.

    The cell's place on its cube face is read from its id; the middle of each neighbour then
    is a point whose own cell is looked up.  Beyond the edge of a face that point lies just
    across it, at the same height, where the next face has the neighbour.
    """
    if not 1 <= level <= 20:
        raise ValueError(f"neighbours are found on levels 1 to 20, got {level}")
    p = f"__{out}_"

    def c(name: str) -> Column:
        return F.col(p + name)

    face = F.shiftrightunsigned(F.col(cell), 61)
    steps = [("face", face), ("o0", face.bitwiseAND(1)), ("i0", F.lit(0).cast("bigint")), ("j0", F.lit(0).cast("bigint"))]
    done, k = 0, 0
    while done < level:
        n = min(LEVELS_PER_STEP, level - done)
        positions = F.shiftrightunsigned(F.col(cell), 61 - 2 * (done + n)).bitwiseAND((1 << 2 * n) - 1)
        table = F.expr("array(" + ",".join(map(str, _inverse_table(n))) + ")")
        steps.append((f"e{k}", F.element_at(table, (F.shiftleft(c(f"o{k}"), 2 * n) + positions + 1).cast("int")).cast("bigint")))
        steps.append((f"i{k + 1}", F.shiftleft(c(f"i{k}"), n) + F.shiftright(c(f"e{k}"), n + 2)))
        steps.append((f"j{k + 1}", F.shiftleft(c(f"j{k}"), n) + F.shiftright(c(f"e{k}"), 2).bitwiseAND((1 << n) - 1)))
        steps.append((f"o{k + 1}", c(f"e{k}").bitwiseAND(3)))
        done, k = done + n, k + 1
    sides = F.explode(F.array(*[F.struct(F.lit(a).alias("i"), F.lit(b).alias("j")) for a, b in ((0, -1), (1, 0), (0, 1), (-1, 0))]))
    keep = [col for col in df.columns if col != out]
    placed = df.select(*keep, *[expr.alias(p + name) for name, expr in steps]).select(
        *keep, c("face"), c(f"i{k}").alias(p + "i"), c(f"j{k}").alias(p + "j"), sides.alias(p + "side"))

    def across(place: Column) -> Column:
        """The middle of a cell in face coordinates; an eighth of a cell outside the face for one beyond it."""
        st = (place + 0.5) / float(1 << level)
        inner = F.when(st >= 0.5, (4 * st * st - 1) / 3).otherwise((1 - 4 * (1 - st) * (1 - st)) / 3)
        beyond = 1 + 0.125 / (1 << level)
        return F.when(st > 1, beyond).when(st < 0, -beyond).otherwise(inner)

    u, v, f = c("u"), c("v"), c("face")
    one = F.lit(1.0)
    point = placed.select(*keep, f, across(c("i") + c("side")["i"]).alias(p + "u"), across(c("j") + c("side")["j"]).alias(p + "v")).select(
        *keep,
        F.when(f == 0, one).when(f == 1, -u).when(f == 2, -u).when(f == 3, -one).when(f == 4, v).otherwise(v).alias(p + "x"),
        F.when(f == 0, u).when(f == 1, one).when(f == 2, -v).when(f == 3, -v).when(f == 4, -one).otherwise(u).alias(p + "y"),
        F.when(f == 0, v).when(f == 1, v).when(f == 2, one).when(f == 3, -u).when(f == 4, -u).otherwise(-one).alias(p + "z"),
    )
    degrees = point.select(*keep, F.degrees(F.atan2(c("z"), F.sqrt(c("x") * c("x") + c("y") * c("y")))).alias(p + "lat"),
                           F.degrees(F.atan2(c("y"), c("x"))).alias(p + "lng"))
    return with_cell_id(degrees, p + "lat", p + "lng", out, level).drop(p + "lat", p + "lng")
