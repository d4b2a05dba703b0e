"""Table contracts: column order and types, Silver names, tags, roles, ranges.

These are configuration, not code: every operator takes column names as
arguments, and the manufacturing tables are described here once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """One column of a Bronze contract.

    ``kind`` is one of ``string``, ``decimal``, ``double``, ``timestamp``,
    ``boolean``. ``max_length`` bounds strings; ``precision``/``scale`` bound
    decimals.
    """

    name: str
    kind: str
    header: str = ""
    max_length: int | None = None
    precision: int | None = None
    scale: int | None = None

    @property
    def spark_type(self) -> str:
        if self.kind == "decimal":
            return f"decimal({self.precision},{self.scale})"
        return {
            "string": "string",
            "double": "double",
            "timestamp": "timestamp_ntz",
            "boolean": "boolean",
        }[self.kind]

    @property
    def data_type(self) -> DataType:
        if self.kind == "decimal":
            return DecimalType(self.precision, self.scale)
        return {
            "string": StringType(),
            "double": DoubleType(),
            "timestamp": TimestampNTZType(),
            "boolean": BooleanType(),
        }[self.kind]


def schema_of(fields) -> StructType:
    """Spark schema of a sequence of :class:`Field`."""
    return StructType([StructField(f.name, f.data_type) for f in fields])


def _dec(name, header, p, s):
    return Field(name, "decimal", header, precision=p, scale=s)


def _dbl(name, header):
    return Field(name, "double", header)


def _ts(name, header):
    return Field(name, "timestamp", header)


# Bronze jobs, in file order. The header names are those of the landing files.
JOB_FIELDS = (
    Field("job_id", "string", "Job_ID", max_length=10),
    Field("machine_id", "string", "Machine_ID", max_length=10),
    Field("operation_type", "string", "Operation_Type", max_length=100),
    _dec("material_used", "Material_Used", 10, 2),
    _dec("processing_time", "Processing_Time", 10, 0),
    _dec("energy_consumption", "Energy_Consumption", 10, 2),
    _dec("machine_availability", "Machine_Availability", 10, 0),
    _ts("scheduled_start", "Scheduled_Start"),
    _ts("scheduled_end", "Scheduled_End"),
    _ts("actual_start", "Actual_Start"),
    _ts("actual_end", "Actual_End"),
    Field("job_status", "string", "Job_Status", max_length=100),
    Field("optimization_category", "string", "Optimization_Category", max_length=100),
)

# Bronze production, in file order.
PRODUCTION_FIELDS = (
    Field("production_id", "string", "Production_ID"),
    _dec("production_volume", "ProductionVolume", 10, 0),
    _dbl("production_cost", "ProductionCost"),
    _dbl("supplier_quality", "SupplierQuality"),
    _dec("delivery_delay", "DeliveryDelay", 3, 0),
    _dbl("defect_rate", "DefectRate"),
    _dbl("quality_score", "QualityScore"),
    _dec("maintenance_hours", "MaintenanceHours", 3, 0),
    _dbl("downtime_percentage", "DowntimePercentage"),
    _dbl("inventory_turnover", "InventoryTurnover"),
    _dbl("stockout_rate", "StockoutRate"),
    _dbl("worker_productivity", "WorkerProductivity"),
    _dec("safety_incidents", "SafetyIncidents", 3, 0),
    _dbl("energy_consumption", "EnergyConsumption"),
    _dbl("energy_efficiency", "EnergyEfficiency"),
    _dbl("additive_process_time", "AdditiveProcessTime"),
    _dbl("additive_material_cost", "AdditiveMaterialCost"),
    Field("defect_status", "boolean", "DefectStatus"),
)

JOB_COLUMNS = tuple(f.name for f in JOB_FIELDS)
PRODUCTION_COLUMNS = tuple(f.name for f in PRODUCTION_FIELDS)
LINEAGE_COLUMNS = ("src_file", "src_time", "src_line")

# The 16 production measures, production_volume to additive_material_cost.
PRODUCTION_MEASURES = PRODUCTION_COLUMNS[1:17]

# Silver jobs renames the four times with a _ts suffix.
JOB_TIME_RENAMES = {
    "scheduled_start": "scheduled_start_ts",
    "scheduled_end": "scheduled_end_ts",
    "actual_start": "actual_start_ts",
    "actual_end": "actual_end_ts",
}
SILVER_JOB_COLUMNS = tuple(JOB_TIME_RENAMES.get(c, c) for c in JOB_COLUMNS) + ("dept_tag",)

# Silver production adds units to the measure names.
PRODUCTION_RENAMES = {
    "production_cost": "production_cost_usd",
    "supplier_quality": "supplier_quality_percent",
    "delivery_delay": "delivery_delay_days",
    "defect_rate": "defect_rate_percent",
    "quality_score": "quality_score_percent",
    "downtime_percentage": "downtime_percent",
    "inventory_turnover": "inventory_turnover_ratio",
    "stockout_rate": "stockout_rate_percent",
    "worker_productivity": "worker_productivity_percent",
    "safety_incidents": "safety_incident_count",
    "energy_consumption": "energy_consumption_kwh",
    "energy_efficiency": "energy_efficiency_ratio",
    "additive_process_time": "additive_process_hours",
    "additive_material_cost": "additive_material_cost_usd",
}
SILVER_PRODUCTION_COLUMNS = (
    ("production_id", "output_level")
    + tuple(PRODUCTION_RENAMES.get(c, c) for c in PRODUCTION_COLUMNS[1:])
    + ("dept_tag",)
)

# Owning department written into rows loaded from each landing folder.
JOB_DEPT = "PRODUCTION"
PRODUCTION_DEPT = "QUALITY"

# Output levels of the batch Silver load: inclusive volume ranges, else UNKNOWN.
BATCH_LEVEL_RANGES = (
    (100, 324, "LOW"),
    (325, 549, "MID_LOW"),
    (550, 774, "MID_HIGH"),
    (775, 999, "HIGH"),
)
BATCH_LEVEL_DEFAULT = "UNKNOWN"

# Output levels of the change merge: first threshold the volume is below.
MERGE_LEVEL_CUTS = (100, 300, 600, 900)
MERGE_LEVEL_LABELS = ("LOW", "MID_LOW", "MID", "MID_HIGH", "HIGH")

# Sort order of output levels in reports; others sort last.
LEVEL_ORDER = ("LOW", "MID_LOW", "MID_HIGH", "HIGH")

# Defect flag labels: false is low (낮음), true is high (높음), null Undefined.
DEFECT_LOW = "낮음"
DEFECT_HIGH = "높음"
DEFECT_UNDEFINED = "Undefined"

# Efficiency categories in report order.
EFFICIENCY_CATEGORIES = (
    "Low Efficiency",
    "Moderate Efficiency",
    "High Efficiency",
    "Optimal Efficiency",
)

# Governance: roles, which departments each role's rows come from (None: all
# rows, even a null department), and who sees tagged columns clear or masked.
ROLES = (
    "ACCOUNTADMIN",
    "DATA_ANALYTICS_TEAM",
    "PRODUCTION_ENGINEERING_TEAM",
    "PRODUCTION_MANAGEMENT_TEAM",
    "QUALITY_ENGINEERING_TEAM",
    "QUALITY_MANAGEMENT_TEAM",
    "STRATEGIC_PLANNING_TEAM",
    "TEST_USER",
)
ROW_POLICY = {
    "ACCOUNTADMIN": None,
    "DATA_ANALYTICS_TEAM": None,
    "STRATEGIC_PLANNING_TEAM": None,
    "PRODUCTION_ENGINEERING_TEAM": ("PRODUCTION", "ANALYTICS"),
    "PRODUCTION_MANAGEMENT_TEAM": ("PRODUCTION", "ANALYTICS"),
    "QUALITY_ENGINEERING_TEAM": ("QUALITY", "ANALYTICS"),
    "QUALITY_MANAGEMENT_TEAM": ("QUALITY", "ANALYTICS"),
    "TEST_USER": (),
}
CLEAR_ROLES = ROLES[:6]
MASKED_ROLES = ("STRATEGIC_PLANNING_TEAM",)
NO_PERMISSION = "**No permission**"

# Sensitive columns of the Silver tables (tag value MEDIUM or HIGH).
SILVER_JOB_TAGS = {
    "machine_id": "MEDIUM",
    "scheduled_start_ts": "MEDIUM",
    "scheduled_end_ts": "MEDIUM",
}
SILVER_PRODUCTION_TAGS = {
    "output_level": "HIGH",
    "supplier_quality_percent": "HIGH",
    "defect_rate_percent": "HIGH",
    "quality_score_percent": "HIGH",
    "worker_productivity_percent": "HIGH",
    "safety_incident_count": "HIGH",
}

# Sensitive columns of the Bronze tables.
BRONZE_JOB_TAGS = {"machine_id": "MEDIUM", "scheduled_start": "MEDIUM", "scheduled_end": "MEDIUM"}
BRONZE_PRODUCTION_TAGS = {
    "supplier_quality": "HIGH",
    "defect_rate": "HIGH",
    "quality_score": "HIGH",
    "worker_productivity": "HIGH",
    "safety_incidents": "HIGH",
}
GOLD_DEPT = "ANALYTICS"

# Documented inclusive ranges of the production measures.
PRODUCTION_RANGES = {
    "production_volume": (100, 1000),
    "production_cost": (5000, 20000),
    "supplier_quality": (80, 100),
    "delivery_delay": (0, 5),
    "defect_rate": (0.5, 5),
    "quality_score": (60, 100),
    "maintenance_hours": (0, 24),
    "downtime_percentage": (0, 5),
    "inventory_turnover": (2, 10),
    "stockout_rate": (0, 10),
    "worker_productivity": (80, 100),
    "safety_incidents": (0, 10),
    "energy_consumption": (1000, 5000),
    "energy_efficiency": (0.1, 0.5),
    "additive_process_time": (1, 10),
    "additive_material_cost": (100, 500),
}

# Contract types of the landing job fields, as warehouse types.
JOB_WAREHOUSE_TYPES = {
    "Job_ID": "VARCHAR(10)",
    "Machine_ID": "VARCHAR(10)",
    "Operation_Type": "VARCHAR(100)",
    "Material_Used": "NUMBER(10,2)",
    "Processing_Time": "NUMBER(10,0)",
    "Energy_Consumption": "NUMBER(10,2)",
    "Machine_Availability": "NUMBER(10,0)",
    "Scheduled_Start": "TIMESTAMP_NTZ",
    "Scheduled_End": "TIMESTAMP_NTZ",
    "Actual_Start": "TIMESTAMP_NTZ",
    "Actual_End": "TIMESTAMP_NTZ",
    "Job_Status": "VARCHAR(100)",
    "Optimization_Category": "VARCHAR(100)",
}

# Landing folders: stage name and the path rule of the files each load reads.
JOB_STAGE = "hybrid_stage"
PRODUCTION_STAGE = "defect_stage"
JOB_PATH_PATTERN = r"(?i)\.csv$"
PRODUCTION_PATH_PATTERN = r"^snowpipe/.*\.csv$"
