"""The procurement preset: every constant that fixes what the jobs compute.

Operators take column names and value lists as parameters; this module holds
the values used for the public-procurement catalogue so that they live in one
place and read in their natural order.
"""

from __future__ import annotations

CASE_COL = "cig"
LOAD_TIME_COL = "data_inserimento"

NOTICES = "tender_notices"

# Event sources: (table, time column, activity name).  The position in this
# list is also the activity rank used to break ties at equal timestamps.
EVENT_SOURCES = [
    ("tender_notices", "data_pubblicazione", "TENDER_NOTICE"),
    ("publications", "data_guce", "PUBLICATIONS-EU"),
    ("publications", "data_guri", "PUBLICATIONS-IT"),
    ("awards", "data_aggiudicazione_definitiva", "AWARDS"),
    ("contract_starts", "data_stipula_contratto", "CONTRACT_START"),
    ("subcontracts", "data_autorizzazione", "SUBCONTRACTS"),
    ("progress_states", "data_emissione_sal", "PROGRESS_STATES"),
    ("suspensions", "data_sospensione", "SUSPENSIONS"),
    ("suspensions", "data_ripresa", "REPRISE"),
    ("variants", "data_approvazione_variante", "VARIANTS"),
    ("contract_ends", "data_effettiva_ultimazione", "CONTRACT_END"),
    ("contract_ends", "data_cert_collaudo", "TESTING"),
]

ACTIVITY_ORDER = [name for _, _, name in EVENT_SOURCES]
START_ACTIVITY = "TENDER_NOTICE"
END_ACTIVITY = "CONTRACT_END"

EVENT_TABLES = [
    "tender_notices",
    "publications",
    "awards",
    "contract_starts",
    "subcontracts",
    "progress_states",
    "suspensions",
    "variants",
    "contract_ends",
]
LIFECYCLE_TABLES = [t for t in EVENT_TABLES if t != NOTICES]

# Tables profiled as loaded and cleaned, in catalogue order.
PROFILED_TABLES = [
    "tender_notices",
    "awards",
    "publications",
    "contract_starts",
    "progress_states",
    "suspensions",
    "variants",
    "subcontracts",
    "contract_ends",
    "contracting_authorities",
]
# Tables audited as delivered.
DELIVERED_TABLES = PROFILED_TABLES + ["ted_matches", "csv_exports"]

# Case attributes carried by notice events, in log column order.
CASE_ATTRIBUTES = [
    "oggetto_principale_contratto",
    "accordo_quadro",
    "importo_lotto",
    "cpv_division",
    "sezione_regionale",
    "cod_tipo_scelta_contraente",
    "cod_modalita_realizzazione",
]

LOG_COLUMNS = ["case_id", "event_name", "event_timestamp"] + CASE_ATTRIBUTES + ["case_len"]

# Literal text cleaning of notices, applied in this order.
SECTOR_REMOVALS = ["SETTORI "]
REGION_REPLACEMENTS = [
    ("SEZIONE REGIONALE  ", ""),
    ("SEZIONE REGIONALE ", ""),
    ("PROVINCIA AUTONOMA DI", "PA"),
]
CONTRACT_TYPE_REPLACEMENTS = [
    ("FORNITURE", "U"),
    ("SERVIZI", "S"),
    ("LAVORI", "W"),
]

# Cohort conditions on cleaned notice columns: every column must hold one of
# its listed texts.
COHORT_FILTERS = {
    "settore": ["ORDINARI"],
    "accordo_quadro": ["0"],
    "cod_tipo_scelta_contraente": ["24", "27", "1", "4", "34", "8", "6"],
    "cod_modalita_realizzazione": ["1", "11", "7"],
    "anno_pubblicazione": ["2016", "2017", "2018", "2019", "2020", "2021", "2022"],
}

EXCLUDED_REGIONS = ["NON CLASSIFICATO"]

# Amount thresholds of stage three, by label, in report order.
THRESHOLDS = [("LAVORI", 5382000.0), ("SERVIZI", 215000.0), ("FORNITURE", 215000.0)]
# The same thresholds keyed by the recoded contract type.
TYPE_THRESHOLDS = [("W", 5382000.0), ("S", 215000.0), ("U", 215000.0)]

# Regional sections eligible for the threshold splits, spelled as the split job
# lists them (including one with a leading space).
SPLIT_REGIONS = [
    "LOMBARDIA",
    "PIEMONTE",
    "LAZIO",
    "SICILIA",
    "VENETO",
    "TOSCANA",
    "EMILIA ROMAGNA",
    "CAMPANIA",
    "PUGLIA",
    "SARDEGNA",
    "LIGURIA",
    "CALABRIA",
    "MARCHE",
    "ABRUZZO",
    "FRIULI VENEZIA GIULIA",
    "UMBRIA",
    "BASILICATA",
    "PROVINCIA AUTONOMA DI BOLZANO",
    "PROVINCIA AUTONOMA DI TRENTO",
    "VALLE D'AOSTA",
    "MOLISE",
    " PROVINCIA AUTONOMA DI BOLZANO",
]
# The same list spelled as stage one cleans regions.
SPLIT_REGIONS_NORMALIZED = [
    "LOMBARDIA",
    "PIEMONTE",
    "LAZIO",
    "SICILIA",
    "VENETO",
    "TOSCANA",
    "EMILIA ROMAGNA",
    "CAMPANIA",
    "PUGLIA",
    "SARDEGNA",
    "LIGURIA",
    "CALABRIA",
    "MARCHE",
    "ABRUZZO",
    "FRIULI VENEZIA GIULIA",
    "UMBRIA",
    "BASILICATA",
    "PA BOLZANO",
    "PA TRENTO",
    "VALLE D'AOSTA",
    "MOLISE",
    " PA BOLZANO",
]

# Tokens read as null in raw ';'-separated export files (besides the empty field).
CSV_NULL_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A record loaded more than this many seconds after its own time is late.
LATE_AFTER_SECONDS = 30 * 24 * 3600

# Lifecycle precedence rules: the first activity must not come after the second.
LIFECYCLE_RULES = [
    ("AWARDS", "CONTRACT_START"),
    ("CONTRACT_START", "CONTRACT_END"),
    ("CONTRACT_END", "TESTING"),
    ("SUSPENSIONS", "REPRISE"),
    ("CONTRACT_START", "PROGRESS_STATES"),
]

# Columns whose value frequencies are profiled, per table (the catalogue's
# acceptance-test and completion exports both live in contract_ends here).
PROFILED_COLUMNS = {
    "tender_notices": [
        "cig",
        "oggetto_principale_contratto",
        "accordo_quadro",
        "stato",
        "settore",
        "cod_tipo_scelta_contraente",
        "tipo_scelta_contraente",
        "cod_modalita_realizzazione",
        "modalita_realizzazione",
        "sezione_regionale",
        "anno_pubblicazione",
        "cpv_division",
        "flag_prevalente",
    ],
    "awards": ["criterio_aggiudicazione"],
    "contract_ends": [
        "esito_collaudo",
        "cod_motivo_risoluzione",
        "motivo_risoluzione",
        "cod_motivo_interruzione_anticipata",
        "motivo_interruzione_anticipata",
    ],
    "suspensions": ["descrizione_motivo"],
    "contracting_authorities": ["natura_giuridica_codice", "natura_giuridica_descrizione"],
    "subcontracts": ["cod_categoria", "descrizione_categoria"],
    "variants": ["cod_motivo_variante", "motivo_variante"],
}
# The same for sources that arrive as raw export files, by the start of the file name.
PROFILED_EXPORTS = {
    "ECONOMIC_OPERATOR": ["ruolo", "tipo_soggetto"],
    "WORK_CATEGORY": ["id_categoria", "descrizione", "cod_tipo_categoria", "descrizione_tipo_categoria"],
}

# Types of catalogue columns that are not text, for catalogues delivered as
# delimited text files (every other column stays text, so codes keep their
# leading zeros).
CATALOGUE_TYPES = {
    "id_aggiudicazione": "bigint",
    "numero_offerte_ammesse": "bigint",
    "numero_sal": "bigint",
    "importo_lotto": "double",
    "importo_aggiudicazione": "double",
    "ribasso_aggiudicazione": "double",
    "importo_sal": "double",
    "importo_variante": "double",
    "importo_subappalto": "double",
    "data_inserimento": "timestamp_ntz",
}
