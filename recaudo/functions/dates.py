"""Calendar-quarter expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year(date: Column | str) -> Column:
    return F.year(date).cast("int")


def quarter(date: Column | str) -> Column:
    return F.quarter(date).cast("int")


def quarter_start(anio: Column | str, trimestre: Column | str) -> Column:
    """First day of a quarter."""
    anio, trimestre = F.col(anio) if isinstance(anio, str) else anio, \
        F.col(trimestre) if isinstance(trimestre, str) else trimestre
    return F.make_date(anio, trimestre * 3 - 2, F.lit(1))


def quarter_end(anio: Column | str, trimestre: Column | str) -> Column:
    """Last day of a quarter, inclusive."""
    return F.date_sub(F.add_months(quarter_start(anio, trimestre), 3), 1)


def quarter_label(anio: Column | str, trimestre: Column | str) -> Column:
    """Quarter label such as ``T3 2024``."""
    return F.format_string("T%d %d", trimestre, anio)


def quarter_index(anio: Column | str, trimestre: Column | str) -> Column:
    """Quarters counted from year 0, so consecutive quarters differ by one."""
    anio = F.col(anio) if isinstance(anio, str) else anio
    trimestre = F.col(trimestre) if isinstance(trimestre, str) else trimestre
    return anio * 4 + trimestre


def date_quarter_index(date: Column | str) -> Column:
    return quarter_index(year(date), quarter(date))


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def index_year(index: Column | str) -> Column:
    """Year of a quarter that ``quarter_index`` numbered."""
    return F.floor(((F.col(index) if isinstance(index, str) else index) - 1) / 4).cast("int")


def index_quarter(index: Column | str) -> Column:
    """Quarter of the year, 1 to 4, of a quarter that ``quarter_index`` numbered."""
    return (((F.col(index) if isinstance(index, str) else index) - 1) % 4 + 1).cast("int")
