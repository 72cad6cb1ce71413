"""Study settings and the raw inputs every job starts from.

``StudyInputs`` reads the study tables of one data folder with subject keys
already normalized. Nothing here runs a Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.recode import recode_values
from trialworks.functions.scoring import INSTRUMENTS, score_scale
from trialworks.functions.text import normalize_email
from trialworks.operators.skew import DEFAULT_HOT_ROWS
from trialworks.sources import tables as T
from trialworks.sources.store import TableStore, input_scope

# Raw arm codes of the assignment sheet and the arm each stands for; codes
# match exactly, case and spaces counting.
ARM_CODES = (("gcbt", "GCBT"), ("app", "App"), ("waiting_list", "WL"))


@dataclass(frozen=True)
class StudySettings:
    arm_codes: tuple[tuple[str, str], ...] = ARM_CODES
    control_arm: str = "WL"
    treated_arms: tuple[str, ...] = ("GCBT", "App")
    reference_year: int = 2022
    min_waves: int = 2
    hot_rows: int = DEFAULT_HOT_ROWS
    demographic_variables: tuple[str, ...] = field(default=(
        "cor", "sexo", "orientacao_sexual", "estado_civil", "filhos", "renda_merged",
        "grau_de_escolaridade", "trabalho"))


DEFAULT_SETTINGS = StudySettings()

ITEM_COLUMNS = [c for inst in INSTRUMENTS for c in inst.items]
NEQ_ITEMS = list(range(1, 21))


class StudyInputs:
    """The raw tables of one data folder, read lazily with only the needed columns."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._manifest: DataFrame | None = None

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return T.read_table(self.spark, self.data_dir, name, columns)

    def store(self, tables: list[str], extra: str = "") -> TableStore:
        scope = input_scope(self.spark, self.data_dir, tables, extra + repr(self.settings))
        return TableStore(self.spark, scope)

    def manifest(self) -> DataFrame:
        """Wave manifest; Spark broadcasts it by its size."""
        if self._manifest is None:
            self._manifest = self.table(T.MANIFEST, ["source_file", "label", "wave", "week", "waiting_list_form"])
        return self._manifest

    def responses(self, columns: list[str]) -> DataFrame:
        """Questionnaire rows (exact copies included) with the e-mail normalized."""
        cols = list(dict.fromkeys(["email", *columns]))
        df = self.table(T.QUESTIONNAIRE, cols)
        return df.withColumn("email", normalize_email("email"))

    def subject_keys(self) -> DataFrame:
        """Normalized e-mail of every stored response: the cheap input for finding hot subjects."""
        return self.responses([]).select("email")

    def scored_rows(self, extra: list[str] | None = None) -> DataFrame:
        """One row per stored response (copies included): id, e-mail, wave, three totals."""
        extra = extra or []
        df = self.responses(["submission_id", "source_file", *ITEM_COLUMNS, *extra])
        df = df.select("submission_id", "source_file", "email", *extra,
                       *[score_scale(inst).alias(inst.name) for inst in INSTRUMENTS])
        wave = self.manifest().select("source_file", "wave")
        return df.join(wave, "source_file", "left")

    def arm_rows(self) -> DataFrame:
        """Assignment rows with normalized e-mail and the mapped arm (NULL if unmapped)."""
        df = self.table(T.ARMS, ["email", "group"])
        return df.select(normalize_email("email").alias("email"),
                         recode_values(F.col("group"), self.settings.arm_codes).alias("arm"))

    def resolved_arms(self) -> DataFrame:
        """One row per normalized e-mail: the single mapped arm (NULL if none or conflicting)."""
        rows = self.arm_rows().filter(F.col("email").isNotNull())
        # Arms are aggregated as positions in the declared label list: integer minima and
        # maxima keep a hash aggregate (string ones would sort every assignment row).
        labels = F.array(*[F.lit(label) for label in sorted({label for _, label in self.settings.arm_codes})])
        position = F.array_position(labels, F.col("arm"))
        agg = rows.groupBy("email").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.min(position).alias("_lo"), F.max(position).alias("_hi"))
        arm = F.when(F.col("_lo") == F.col("_hi"), F.element_at(labels, F.col("_lo").cast("int")))
        return agg.select("email", arm.alias("arm"), "n_rows")

    def arm_of_subject(self) -> DataFrame:
        return self.resolved_arms().filter(F.col("arm").isNotNull()).select("email", "arm")

    def demographic_rows(self, columns: list[str]) -> DataFrame:
        df = self.table(T.DEMOGRAPHICS, ["email", *columns])
        return df.withColumn("email", normalize_email("email")).filter(F.col("email").isNotNull())
