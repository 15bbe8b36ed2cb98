"""Detector label handling: object kinds, vehicle names and class names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased labels that name each kind of object the rules look at.
PERSON_LABELS = ("person",)
HELMET_LABELS = ("helmet",)
MOTORCYCLE_LABELS = ("motorbike", "motorcycle", "scooter", "moped")
CAR_LABELS = ("car", "bus", "truck", "van")
LIGHT_MARKER = "traffic"  # any label containing this word is a traffic light

PERSON, HELMET, MOTORCYCLE, CAR, LIGHT = "person", "helmet", "motorcycle", "car", "light"


def object_kind(label: Column) -> Column:
    """person, helmet, motorcycle, car or light from the lower-cased label, else null."""
    low = F.lower(label)
    return (
        F.when(low.isin(*PERSON_LABELS), F.lit(PERSON))
        .when(low.isin(*HELMET_LABELS), F.lit(HELMET))
        .when(low.isin(*MOTORCYCLE_LABELS), F.lit(MOTORCYCLE))
        .when(low.isin(*CAR_LABELS), F.lit(CAR))
        .when(low.contains(LIGHT_MARKER), F.lit(LIGHT))
    )


def vehicle_name(label: Column) -> Column:
    """First character upper case, all others lower case ('auto Rickshaw' -> 'Auto rickshaw')."""
    return F.concat(F.upper(F.substring(label, 1, 1)), F.lower(F.substring(label, 2, 2147483647)))


def class_label(label: Column, class_name: Column, cls: Column) -> Column:
    """The detector's label, else the class map's name, else the class id as text."""
    return F.coalesce(label, class_name, cls.cast("string"))
