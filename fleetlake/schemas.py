"""Schemas of the snapshot document and of every layer table.

Column names are the data contract shared with downstream dashboards, so they
stay exactly as the feed and the stores name them.
"""

from __future__ import annotations

# The snapshot document as the live positions API returns it:
# {hr, l: [{c, cl, sl, lt0, lt1, qv, vs: [{p, a, ta, py, px, sv, is}]}]}
VEHICLE_DDL = "p: bigint, a: boolean, ta: string, py: double, px: double, sv: string, `is`: string"
LINE_DDL = (
    "c: string, cl: bigint, sl: bigint, lt0: string, lt1: string, qv: bigint, "
    f"vs: array<struct<{VEHICLE_DDL}>>"
)
SNAPSHOT_DDL = f"hr string, l array<struct<{LINE_DDL}>>"

# Feed columns of one flattened vehicle row, in bronze order.
LINE_FIELDS = ["c", "cl", "sl", "lt0", "lt1", "qv"]
VEHICLE_FIELDS = ["p", "a", "ta", "py", "px", "sv", "vs_is"]
FEED_COLUMNS = ["hr", *LINE_FIELDS, *VEHICLE_FIELDS]

BRONZE_DDL = (
    "hr string, c string, cl bigint, sl bigint, lt0 string, lt1 string, qv bigint, p bigint, a boolean, "
    "ta string, py double, px double, sv string, vs_is string, dt_processamento timestamp_ntz, id_arquivo bigint"
)
BRONZE_COLUMNS = [*FEED_COLUMNS, "dt_processamento", "id_arquivo"]

SILVER_DDL = (
    "hr string, c string, cl int, sl int, lt0 string, lt1 string, qv int, p int, a boolean, "
    "ta string, py double, px double, sv string, vs_is string, dt_delta timestamp_ntz, dt_processamento timestamp"
)
SILVER_COLUMNS = [*FEED_COLUMNS, "dt_delta", "dt_processamento"]

# Bronze columns that narrow from bigint to int on the way to silver.
NARROWED_TO_INT = ["cl", "sl", "qv", "p"]

# Silver name -> gold business name, in gold column order (destination before origin).
GOLD_RENAMES = [
    ("hr", "hr_referencia"),
    ("c", "cd_letreiro"),
    ("cl", "cd_linha"),
    ("sl", "nu_sentido"),
    ("lt1", "ds_destino"),
    ("lt0", "ds_origem"),
    ("qv", "qtde_veiculos_localizados"),
    ("p", "cd_prefixo_veiculo"),
    ("a", "flg_acessibilidade"),
    ("ta", "hr_localizacao"),
    ("py", "latitude"),
    ("px", "longitude"),
    ("sv", "sv"),
    ("vs_is", "vs_is"),
    ("dt_delta", "dt_delta"),
    ("dt_processamento", "dt_processamento"),
]
GOLD_COLUMNS = [gold for _, gold in GOLD_RENAMES]
GOLD_DDL = (
    "hr_referencia string, cd_letreiro string, cd_linha int, nu_sentido int, ds_destino string, ds_origem string, "
    "qtde_veiculos_localizados int, cd_prefixo_veiculo int, flg_acessibilidade boolean, hr_localizacao string, "
    "latitude double, longitude double, sv string, vs_is string, dt_delta timestamp_ntz, dt_processamento timestamp"
)

REGISTRY_DDL = "id bigint, nm_arquivo string, dt_processamento timestamp_ntz, nr_tamanho_byte bigint"
PROCESS_LOG_DDL = (
    "nm_processo string, dt_processamento timestamp_ntz, dt_delta date, ds_status int, ds_log string, "
    "qtde_registro bigint"
)

# A listing of landed objects, as the binary-file source returns it.
LANDED_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"

# A record of the chunk topic, as a message source returns it.
MESSAGE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)

# Process names written to the process log.
FILE_TO_BRONZE = "file_to_bronze"
BRONZE_TO_SILVER = "bronze_to_silver"
SILVER_TO_GOLD = "silver_to_gold"
HISTORY_REBUILD = "history_rebuild"
