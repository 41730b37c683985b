"""The registry's results stated in plain SQL (DuckDB dialect).

These statements say what the main queries return, written independently
of the DataFrame code, over the input tables registered as views under
their own names (customer_sheet, address_sheet, load_batches). Tests run
both and compare.
"""

# Unicode whitespace of a cell (the characters for which Python's
# str.isspace() is true), as an RE2 character class.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_LAYERS = r"""
WITH c AS (SELECT DISTINCT * FROM customer_sheet),
cv AS (
  SELECT *, list_filter([
      CASE WHEN id_cliente IS NULL OR regexp_replace(id_cliente, '^WS+|WS+$', '', 'g') = ''
           THEN 'id_cliente: campo obrigatório' END,
      CASE WHEN nome IS NULL OR regexp_replace(nome, '^WS+|WS+$', '', 'g') = ''
           THEN 'nome: campo obrigatório' END,
      CASE WHEN cpf IS NULL OR regexp_replace(cpf, '^WS+|WS+$', '', 'g') = ''
           THEN 'cpf: campo obrigatório'
           WHEN NOT regexp_full_match(regexp_replace(cpf, '^WS+|WS+$', '', 'g'),
                '\p{Nd}{3}\.\p{Nd}{3}\.\p{Nd}{3}-\p{Nd}{2}')
           THEN 'cpf: formato inválido' END,
      CASE WHEN data_nascimento IS NULL OR regexp_replace(data_nascimento, '^WS+|WS+$', '', 'g') = ''
           THEN 'data_nascimento: campo obrigatório'
           WHEN NOT (regexp_full_match(data_nascimento, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND substr(data_nascimento, 1, 4) <> '0000'
                     AND try_strptime(data_nascimento, '%Y-%m-%d') IS NOT NULL)
           THEN 'data_nascimento: formato inválido' END,
      CASE WHEN status IS NULL OR regexp_replace(status, '^WS+|WS+$', '', 'g') = ''
           THEN 'status: campo obrigatório'
           WHEN status NOT IN ('ativo', 'inativo', 'suspenso') THEN 'status: valor inválido' END,
      CASE WHEN NOT (email IS NULL OR email = ''
                     OR regexp_full_match(regexp_replace(email, '^WS+|WS+$', '', 'g'),
                                          '[^@]+@[^@]+\.[^@]+'))
           THEN 'email: formato inválido' END
    ], lambda x: x IS NOT NULL) AS errs
  FROM c
),
a AS (SELECT DISTINCT * FROM address_sheet),
owners AS (SELECT DISTINCT batch_id, id_cliente FROM cv WHERE len(errs) = 0 AND id_cliente IS NOT NULL),
av AS (
  SELECT a.*, list_filter([
      CASE WHEN a.id_endereco IS NULL OR regexp_replace(a.id_endereco, '^WS+|WS+$', '', 'g') = ''
           THEN 'id_endereco: campo obrigatório' END,
      CASE WHEN a.id_cliente IS NULL OR regexp_replace(a.id_cliente, '^WS+|WS+$', '', 'g') = ''
           THEN 'id_cliente: campo obrigatório'
           WHEN o.id_cliente IS NULL THEN 'id_cliente: cliente inexistente' END,
      CASE WHEN a.cep IS NULL OR NOT regexp_full_match(regexp_replace(a.cep, '^WS+|WS+$', '', 'g'),
                                                    '\p{Nd}{5}-\p{Nd}{3}')
           THEN 'cep: cep inválido' END,
      CASE WHEN a.data_evento IS NULL
             OR NOT regexp_full_match(a.data_evento,
                  '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             OR substr(a.data_evento, 1, 4) = '0000'
             OR try_strptime(a.data_evento, '%Y-%m-%d %H:%M:%S') IS NULL
           THEN 'data_evento: data inválida' END
    ], lambda x: x IS NOT NULL) AS errs
  FROM a LEFT JOIN owners o ON a.batch_id = o.batch_id AND a.id_cliente = o.id_cliente
),
rc AS (SELECT cv.*, b.data_processamento FROM cv JOIN load_batches b USING (batch_id) WHERE len(errs) = 0),
ra AS (SELECT av.*, b.data_processamento FROM av JOIN load_batches b USING (batch_id) WHERE len(errs) = 0),
tc AS (
  SELECT rc.*,
    CASE WHEN regexp_full_match(regexp_replace(id_cliente, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(regexp_replace(id_cliente, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                      '^([+-]?[0-9]+)', 1) AS INTEGER) END AS id_int,
    try_strptime(data_nascimento, '%Y-%m-%d')::DATE AS birth,
    regexp_extract(regexp_replace(data_evento, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
      '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]+))?)?)?$',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS ev
  FROM rc
),
tc2 AS (
  SELECT *, CASE WHEN ev.y <> '' THEN try_strptime(
        printf('%s-%s-%s %s:%s:%s', ev.y, lpad(ev.mo, 2, '0'), lpad(ev.d, 2, '0'),
               lpad(coalesce(nullif(ev.h, ''), '0'), 2, '0'), lpad(coalesce(nullif(ev.mi, ''), '0'), 2, '0'),
               lpad(coalesce(nullif(ev.s, ''), '0'), 2, '0')), '%Y-%m-%d %H:%M:%S')
      + to_microseconds(CAST(rpad(coalesce(substr(ev.f, 1, 6), ''), 6, '0') AS BIGINT)) END AS ts
  FROM tc
),
sc AS (
  SELECT id_int AS id_cliente, nome, email, cpf, birth AS data_nascimento, status, ts AS data_evento,
    batch_id, linha, data_processamento, TIMESTAMP '2025-01-01 00:00:00' AS data_atualizacao
  FROM tc2 WHERE id_int IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_int ORDER BY ts DESC NULLS LAST,
                             data_processamento DESC, batch_id DESC, linha DESC) = 1
),
ta AS (
  SELECT ra.*,
    CASE WHEN regexp_full_match(regexp_replace(id_endereco, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(regexp_replace(id_endereco, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                      '^([+-]?[0-9]+)', 1) AS INTEGER) END AS ide,
    CASE WHEN regexp_full_match(regexp_replace(id_cliente, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(regexp_replace(id_cliente, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                      '^([+-]?[0-9]+)', 1) AS INTEGER) END AS idc,
    try_strptime(data_evento, '%Y-%m-%d %H:%M:%S') AS ts
  FROM ra
),
sa AS (
  SELECT ide AS id_endereco, idc AS id_cliente, cep, logradouro, numero, complemento, bairro, cidade,
    estado, ts AS data_evento, batch_id, linha, data_processamento,
    TIMESTAMP '2025-01-01 00:00:00' AS data_atualizacao
  FROM ta WHERE ide IS NOT NULL AND idc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ide ORDER BY ts DESC NULLS LAST,
                             data_processamento DESC, batch_id DESC, linha DESC) = 1
),
mart AS (
  SELECT c.id_cliente, coalesce(a.id_endereco, -1) AS id_endereco, c.nome, c.email, c.cpf, c.status,
    c.data_nascimento,
    CASE WHEN a.logradouro IS NULL OR trim(a.logradouro, ' ') = '' OR lower(a.logradouro) = 'nan'
         THEN 'Sem endereço' ELSE a.logradouro END AS logradouro,
    coalesce(a.bairro, 'Sem bairro') AS bairro,
    coalesce(a.cidade, 'Sem cidade') AS cidade,
    coalesce(a.data_atualizacao, TIMESTAMP '2025-01-01 00:00:00') AS data_atualizacao,
    CAST(2025 - year(c.data_nascimento)
         - CASE WHEN month(c.data_nascimento) > 1 OR day(c.data_nascimento) > 1 THEN 1 ELSE 0 END
         AS BIGINT) AS idade,
    nullif(coalesce(a.estado, 'Sem estado'), '') AS estado
  FROM sc c LEFT JOIN sa a ON a.id_cliente = c.id_cliente
  WHERE c.status = 'ativo'
)
""".replace("WS", _WS)

# Per customer row: accepted, and the joined rejection reasons.
VALIDATED_CUSTOMERS_SQL = _LAYERS + """
SELECT batch_id, linha, len(errs) = 0 AS valid,
       CASE WHEN len(errs) > 0 THEN array_to_string(errs, '; ') END AS motivo_rejeicao
FROM cv
"""

# Per address row: accepted, and the joined rejection reasons.
VALIDATED_ADDRESSES_SQL = _LAYERS + """
SELECT batch_id, linha, len(errs) = 0 AS valid,
       CASE WHEN len(errs) > 0 THEN array_to_string(errs, '; ') END AS motivo_rejeicao
FROM av
"""

# Current customers: latest accepted record per converted id.
CURRENT_CUSTOMERS_SQL = _LAYERS + "SELECT * FROM sc"

# Current addresses: latest accepted record per converted address id.
CURRENT_ADDRESSES_SQL = _LAYERS + "SELECT * FROM sa"

# The analytics mart as stored (an empty state reads back as NULL).
CUSTOMER_MART_SQL = _LAYERS + "SELECT * FROM mart"

# Mart rows and mean age per reported state.
STATE_REPORT_SQL = _LAYERS + """
SELECT CASE WHEN estado = 'SPP' THEN 'SP' ELSE estado END AS estado,
       COUNT(*) AS total_clientes, ROUND(AVG(idade), 1) AS idade_media
FROM mart GROUP BY 1 ORDER BY total_clientes DESC, estado ASC NULLS FIRST
"""
