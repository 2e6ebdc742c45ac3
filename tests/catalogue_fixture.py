"""Small catalogues built by the tests: the schemas of the procurement tables."""

import datetime as dt
import os

SCHEMAS = {
    "tender_notices": "cig string, data_pubblicazione string, settore string, cig_accordo_quadro string, "
    "cod_tipo_scelta_contraente string, tipo_scelta_contraente string, cod_modalita_realizzazione string, "
    "modalita_realizzazione string, anno_pubblicazione string, cod_cpv string, sezione_regionale string, "
    "oggetto_principale_contratto string, importo_lotto double, stato string, flag_prevalente string, "
    "cf_amministrazione_appaltante string, oggetto_lotto string, data_inserimento timestamp_ntz",
    "awards": "cig string, id_aggiudicazione bigint, data_aggiudicazione_definitiva string, "
    "criterio_aggiudicazione string, importo_aggiudicazione double, ribasso_aggiudicazione double, "
    "numero_offerte_ammesse bigint, data_inserimento timestamp_ntz",
    "publications": "cig string, data_guce string, data_guri string, data_albo string, data_inserimento timestamp_ntz",
    "contract_starts": "cig string, data_stipula_contratto string, data_inizio_effettiva string, "
    "data_termine_contrattuale string, data_inserimento timestamp_ntz",
    "progress_states": "cig string, numero_sal bigint, data_emissione_sal string, importo_sal double, "
    "data_inserimento timestamp_ntz",
    "suspensions": "cig string, data_sospensione string, data_ripresa string, descrizione_motivo string, "
    "data_inserimento timestamp_ntz",
    "variants": "cig string, data_approvazione_variante string, cod_motivo_variante string, "
    "motivo_variante string, importo_variante double, data_inserimento timestamp_ntz",
    "subcontracts": "cig string, data_autorizzazione string, cod_categoria string, descrizione_categoria string, "
    "importo_subappalto double, cf_subappaltatore string, data_inserimento timestamp_ntz",
    "contract_ends": "cig string, data_effettiva_ultimazione string, cod_motivo_risoluzione string, "
    "motivo_risoluzione string, cod_motivo_interruzione_anticipata string, "
    "motivo_interruzione_anticipata string, data_cert_collaudo string, esito_collaudo string, "
    "data_inserimento timestamp_ntz",
    "contracting_authorities": "cf_amministrazione_appaltante string, denominazione string, "
    "natura_giuridica_codice string, natura_giuridica_descrizione string, citta_nome string, "
    "sezione_regionale string",
    "ted_matches": "cig_ted string, ted_doc string",
    "csv_exports": "file_name string, body string",
}

LOADED = dt.datetime(2023, 1, 1)


def columns(table):
    return [part.strip().split(" ")[0] for part in SCHEMAS[table].split(",")]


def write_catalogue(spark, folder, rows):
    """Write one Parquet file per table; ``rows`` maps a table to dicts of its values."""
    os.makedirs(folder, exist_ok=True)
    for table, schema in SCHEMAS.items():
        cols = columns(table)
        data = []
        for r in rows.get(table, []):
            full = {c: None for c in cols}
            if "data_inserimento" in cols:
                full["data_inserimento"] = LOADED
            full.update(r)
            data.append(tuple(full[c] for c in cols))
        df = spark.createDataFrame(data, schema).coalesce(1)
        tmp = os.path.join(folder, f"_{table}")
        df.write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, part), os.path.join(folder, f"{table}.parquet"))
    return folder
