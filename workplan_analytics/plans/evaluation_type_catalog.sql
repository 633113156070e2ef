-- Live evaluation types.
SELECT id, nome, descricao FROM tipos_avaliacoes WHERE deleted_at IS NULL
