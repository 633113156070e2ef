-- Every regime row.
SELECT id, nome, descricao FROM tipos_modalidades
