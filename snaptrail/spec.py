"""Declarative description of a monitored register.

A ``RegisterSpec`` names the key, the typed register columns, the watched
columns whose change makes a record "modified", and the labels written into
change rows.  Operators take a spec instead of hard-coding column names, so
the same code monitors any keyed table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class RegisterSpec:
    key: str
    # Typed register columns in their canonical order (the key included).
    columns: tuple[tuple[str, T.DataType], ...]
    # Columns whose change marks a record as modified, in description order.
    watched: tuple[str, ...]
    # Column that is looked up in the division table.
    lookup_field: str
    # Column that joins the key in the fingerprint mode.
    fingerprint_field: str
    # Count columns whose missing or unreadable cells become 0 (so null to 0 is no change).
    zero_defaults: tuple[str, ...] = ()
    footer_rows: int = 2
    active_label: str = "Activo"
    inactive_label: str = "Inactivo"
    unclassified_label: str = "Sin clasificar"
    fallback_description: str = "Cambio en otros campos"
    null_token: str = "nan"
    order: tuple[str, str] = ("file_path", "row_no")
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def types(self) -> dict[str, T.DataType]:
        return dict(self.columns)

    @property
    def numeric(self) -> set[str]:
        return {c for c, t in self.columns if isinstance(t, (T.IntegerType, T.LongType, T.DecimalType, T.DoubleType))}

    def prev(self, name: str) -> str:
        return f"{name}_prev"


MONEY = T.DecimalType(18, 2)

# The postgraduate-programme register: column names and types of a cleaned row.
REGISTER = RegisterSpec(
    key="programme_code",
    columns=(
        ("institution_code", T.LongType()),
        ("institution_name", T.StringType()),
        ("sector", T.StringType()),
        ("department", T.StringType()),
        ("municipality", T.StringType()),
        ("programme_code", T.LongType()),
        ("programme_name", T.StringType()),
        ("modality", T.StringType()),
        ("credits", T.IntegerType()),
        ("duration_periods", T.IntegerType()),
        ("period_unit", T.StringType()),
        ("tuition", MONEY),
        ("admission_frequency", T.StringType()),
        ("registration_date", T.DateType()),
        ("field_broad", T.StringType()),
        ("field_narrow", T.StringType()),
        ("field_detailed", T.StringType()),
        ("knowledge_area", T.StringType()),
        ("degree_level", T.StringType()),
    ),
    # Watched columns, in the order their changes are described.
    watched=("modality", "credits", "tuition", "municipality", "degree_level"),
    lookup_field="field_detailed",
    fingerprint_field="credits",
    zero_defaults=("credits",),
)
