"""Declared schemas of the twelve snapshot tables.

Ids are 64-bit integers, or text throughout a snapshot; timestamps carry no time zone and targets,
actuals and effort percentages are decimal(5,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_DEC = T.DecimalType(5, 2)
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "unidades": _schema(
        ("id", _ID), ("sigla", _S), ("nome", _S), ("unidade_pai_id", _ID),
        ("instituidora", T.BooleanType()), ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "usuarios": _schema(
        ("id", _ID), ("nome", _S), ("email", _S), ("matricula", _S), ("tipo_modalidade_id", _ID),
        ("situacao_funcional", _S), ("participa_programa", T.BooleanType()),
        ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "tipos_modalidades": _schema(("id", _ID), ("nome", _S), ("descricao", _S), ("created_at", _TS)),
    "tipos_avaliacoes": _schema(("id", _ID), ("nome", _S), ("descricao", _S), ("deleted_at", _TS)),
    "tipos_avaliacoes_notas": _schema(
        ("id", _ID), ("tipo_avaliacao_id", _ID), ("nota", _S), ("descricao", _S)),
    "planos_entregas": _schema(
        ("id", _ID), ("nome", _S), ("unidade_id", _ID), ("status", _S), ("data_inicio", _TS),
        ("data_fim", _TS), ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "planos_entregas_entregas": _schema(
        ("id", _ID), ("plano_entrega_id", _ID), ("unidade_id", _ID), ("entrega_pai_id", _ID),
        ("descricao", _S), ("descricao_entrega", _S), ("progresso_esperado", _DEC),
        ("progresso_realizado", _DEC), ("homologado", T.BooleanType()), ("data_inicio", _TS),
        ("data_fim", _TS), ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "planos_trabalhos": _schema(
        ("id", _ID), ("usuario_id", _ID), ("unidade_id", _ID), ("tipo_modalidade_id", _ID),
        ("status", _S), ("carga_horaria", _ID), ("data_inicio", _TS), ("data_fim", _TS),
        ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "planos_trabalhos_entregas": _schema(
        ("id", _ID), ("plano_trabalho_id", _ID), ("plano_entrega_entrega_id", _ID),
        ("forca_trabalho", _DEC), ("descricao", _S), ("created_at", _TS), ("deleted_at", _TS)),
    "planos_trabalhos_consolidacoes": _schema(
        ("id", _ID), ("plano_trabalho_id", _ID), ("data_inicio", _TS), ("data_fim", _TS),
        ("status", _S), ("created_at", _TS), ("deleted_at", _TS)),
    "avaliacoes": _schema(
        ("id", _ID), ("plano_trabalho_consolidacao_id", _ID), ("plano_entrega_id", _ID),
        ("tipo_avaliacao_id", _ID), ("tipo_avaliacao_nota_id", _ID), ("avaliador_id", _ID),
        ("justificativa", _S), ("created_at", _TS), ("deleted_at", _TS)),
    "planos_entregas_entregas_progressos": _schema(
        ("id", _ID), ("plano_entrega_entrega_id", _ID), ("usuario_id", _ID), ("data_progresso", _TS),
        ("progresso_realizado", _DEC), ("observacao", _S), ("created_at", _TS), ("deleted_at", _TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Tables whose rows may repeat under one id as exact copies; queries count
# such rows once.
REPEATING_TABLES = frozenset({"planos_trabalhos_entregas", "avaliacoes", "planos_entregas_entregas_progressos"})


def has_deleted_at(table: str) -> bool:
    return "deleted_at" in TABLE_SCHEMAS[table].fieldNames()


def is_key(column: str) -> bool:
    """Whether a column holds the id of its own row or of another one."""
    return column == "id" or column.endswith("_id")


def table_schema(table: str, key_type: T.DataType = _ID) -> T.StructType:
    """The declared schema of a table with keys of the given type."""
    return T.StructType([T.StructField(f.name, key_type if is_key(f.name) else f.dataType, True) for f in TABLE_SCHEMAS[table].fields])
