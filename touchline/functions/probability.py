"""The standard normal distribution function as a Spark column expression.

Spark SQL has no ``erf``; this is Hart's double-precision rational approximation (1968) in the
arrangement published by G. West, "Better approximations to cumulative normal functions"
(2005), accurate to about 1e-14 over the whole line, evaluated by Horner's rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's numerator and denominator coefficients, highest power first.
_NUM = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871,
        221.213596169931, 220.206867912376]
_DEN = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674,
        637.333633378831, 793.826512519948, 440.413735824752]
_SPLIT = 7.07106781186547
_SQRT_2PI = 2.506628274631


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(x: Column) -> Column:
    """P(Z <= x) for a standard normal Z; null for null input."""
    a = F.abs(x)
    e = F.exp(-a * a / 2.0)
    near = e * _horner(_NUM, a) / _horner(_DEN, a)
    cf = a + F.lit(0.65)
    cf = a + F.lit(4.0) / cf
    cf = a + F.lit(3.0) / cf
    cf = a + F.lit(2.0) / cf
    cf = a + F.lit(1.0) / cf
    far = e / cf / F.lit(_SQRT_2PI)
    tail = F.when(a > 37, F.lit(0.0)).when(a < _SPLIT, near).otherwise(far)
    return F.when(x > 0, F.lit(1.0) - tail).otherwise(tail)


def normal_cdf_py(x: float) -> float:
    """The same approximation in plain Python, for checks and small driver-side use."""
    a = abs(x)
    if a > 37:
        tail = 0.0
    else:
        e = __import__("math").exp(-a * a / 2.0)
        if a < _SPLIT:
            num = 0.0
            for c in _NUM:
                num = num * a + c
            den = 0.0
            for c in _DEN:
                den = den * a + c
            tail = e * num / den
        else:
            cf = a + 0.65
            for k in (4.0, 3.0, 2.0, 1.0):
                cf = a + k / cf
            tail = e / cf / _SQRT_2PI
    return 1.0 - tail if x > 0 else tail
