"""Colour-space conversions as SQL expression text.

Each conversion is written once, as Spark SQL text over column names, so the
same definition serves both a DataFrame column (``F.expr``) and a
``SQLTransformer`` stage that is saved inside a fitted model.

CIE L*a*b* uses the D65 white point; HSV components are in [0, 1].
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# sRGB -> XYZ matrix rows (D65) and the reference white X and Z.
RGB_TO_XYZ = (
    (0.412453, 0.357580, 0.180423),
    (0.212671, 0.715160, 0.072169),
    (0.019334, 0.119193, 0.950227),
)
WHITE_X = 0.95047
WHITE_Z = 1.08883
# f(t) = t^(1/3) above this threshold, else 7.787 t + 16/116.
LAB_EPSILON = 0.008856
LAB_KAPPA = 7.787
# sRGB companding threshold and gamma.
SRGB_THRESHOLD = 0.04045
SRGB_GAMMA = 2.4


# Constants in the SQL text are written as double literals (e.g. 16e0 /
# 116e0): a division of decimal literals would be rounded to six digits.


def _lin(c: str) -> str:
    return (
        f"(CASE WHEN {c} > {SRGB_THRESHOLD} THEN power(({c} + 0.055) / 1.055, {SRGB_GAMMA}) "
        f"ELSE {c} / 12.92 END)"
    )


def _f(t: str) -> str:
    return f"(CASE WHEN {t} > {LAB_EPSILON} THEN cbrt({t}) ELSE {LAB_KAPPA} * {t} + 16e0 / 116e0 END)"


def _scaled(c: str, input_bytes: bool) -> str:
    return f"(CAST({c} AS DOUBLE) / 255.0)" if input_bytes else f"CAST({c} AS DOUBLE)"


def lab_exprs(r: str = "r", g: str = "g", b: str = "b", input_bytes: bool = True) -> dict[str, str]:
    """SQL text for ``lab_l, lab_a, lab_b`` of the colour in columns r, g, b."""
    lin = [_lin(_scaled(c, input_bytes)) for c in (r, g, b)]

    def row(i: int) -> str:
        m = RGB_TO_XYZ[i]
        return f"({m[0]} * {lin[0]} + {m[1]} * {lin[1]} + {m[2]} * {lin[2]})"

    fx = _f(f"({row(0)} / {WHITE_X})")
    fy = _f(row(1))
    fz = _f(f"({row(2)} / {WHITE_Z})")
    return {
        "lab_l": f"(116.0 * {fy} - 16.0)",
        "lab_a": f"(500.0 * ({fx} - {fy}))",
        "lab_b": f"(200.0 * ({fy} - {fz}))",
    }


def lab_select_sql(r: str = "r", g: str = "g", b: str = "b", input_bytes: bool = True) -> str:
    """A ``SQLTransformer`` statement adding ``lab_l, lab_a, lab_b``."""
    cols = ", ".join(f"{e} AS {n}" for n, e in lab_exprs(r, g, b, input_bytes).items())
    return f"SELECT *, {cols} FROM __THIS__"


def rgb_to_lab(df: DataFrame, r: str = "r", g: str = "g", b: str = "b", input_bytes: bool = True) -> DataFrame:
    """Add ``lab_l, lab_a, lab_b`` columns."""
    return df.withColumns({n: F.expr(e) for n, e in lab_exprs(r, g, b, input_bytes).items()})


def hsv_exprs(r: str = "r", g: str = "g", b: str = "b", input_bytes: bool = True) -> dict[str, str]:
    """SQL text for ``h, s, v`` in [0, 1]; expects the scaled channels to be
    available as ``_r, _g, _b`` (see :func:`rgb_to_hsv`)."""
    mx = "greatest(_r, _g, _b)"
    mn = "least(_r, _g, _b)"
    d = f"({mx} - {mn})"
    h6 = (
        f"(CASE WHEN _r > _g AND _r > _b THEN (_g - _b) / {d} "
        f"WHEN _g > _b THEN 2.0 + (_b - _r) / {d} ELSE 4.0 + (_r - _g) / {d} END)"
    )
    h = f"(CASE WHEN {d} = 0 THEN 0.0 ELSE {h6} / 6.0 END)"
    return {
        "h": f"(CASE WHEN {h} < 0 THEN {h} + 1.0 ELSE {h} END)",
        "s": f"(CASE WHEN {d} = 0 THEN 0.0 ELSE {d} / {mx} END)",
        "v": mx,
    }


def rgb_to_hsv(df: DataFrame, r: str = "r", g: str = "g", b: str = "b", input_bytes: bool = True) -> DataFrame:
    """Add ``h, s, v`` columns in [0, 1].

    The scaled channels are staged as columns first so that the expression
    stays small enough for code generation.
    """
    staged = df.withColumns({f"_{c}": F.expr(_scaled(src, input_bytes)) for c, src in zip("rgb", (r, g, b))})
    return staged.withColumns({n: F.expr(e) for n, e in hsv_exprs().items()}).drop("_r", "_g", "_b")


def _f_inv(t: str) -> str:
    return (
        f"(CASE WHEN power({t}, 3) > {LAB_EPSILON} THEN power({t}, 3) "
        f"ELSE ({t} - 16e0 / 116e0) / {LAB_KAPPA} END)"
    )


def _delin(c: str) -> str:
    return (
        f"(CASE WHEN {c} > 0.0031308 THEN 1.055 * power({c}, 1e0 / {SRGB_GAMMA}e0) - 0.055 "
        f"ELSE 12.92 * {c} END)"
    )


# Inverse of RGB_TO_XYZ, computed once from the forward matrix.
def _invert3(m):
    (a, b, c), (d, e, f), (g, h, i) = m
    det = a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
    return (
        ((e * i - f * h) / det, (c * h - b * i) / det, (b * f - c * e) / det),
        ((f * g - d * i) / det, (a * i - c * g) / det, (c * d - a * f) / det),
        ((d * h - e * g) / det, (b * g - a * h) / det, (a * e - b * d) / det),
    )


XYZ_TO_RGB = _invert3(RGB_TO_XYZ)


def lab_to_rgb_bytes(df: DataFrame, l: str = "lab_l", a: str = "lab_a", b: str = "lab_b") -> DataFrame:
    """Add ``r, g, b`` (int 0-255, clipped) by inverting the L*a*b* conversion."""
    fy = f"(({l} + 16.0) / 116.0)"
    fx = f"({fy} + {a} / 500.0)"
    fz = f"({fy} - {b} / 200.0)"
    staged = df.withColumns(
        {
            "_x": F.expr(f"{_f_inv(fx)} * {WHITE_X}"),
            "_y": F.expr(_f_inv(fy)),
            "_z": F.expr(f"{_f_inv(fz)} * {WHITE_Z}"),
        }
    )
    out = {}
    for name, m in zip("rgb", XYZ_TO_RGB):
        linear = f"({m[0]} * _x + {m[1]} * _y + {m[2]} * _z)"
        clipped = f"least(greatest({linear}, 0.0), 1.0)"
        out[name] = F.expr(f"CAST(round({_delin(clipped)} * 255.0) AS INT)")
    return staged.withColumns(out).drop("_x", "_y", "_z")
