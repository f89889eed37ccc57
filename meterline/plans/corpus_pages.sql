WITH pages AS (
    SELECT line_id, CAST(piece_no AS INTEGER) AS piece_no, trim(regexp_replace(piece, '[^A-Za-z0-9]', ' ', 'g')) AS page
    FROM (SELECT line_id, unnest(generate_series(0, len(pieces) - 1)) AS piece_no, unnest(pieces) AS piece
          FROM (SELECT line_id, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'doc id=') AS pieces FROM corpus_lines)))
SELECT line_id, piece_no, page FROM pages WHERE page <> ''
