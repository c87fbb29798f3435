WITH built_in(motif, regex, motif_role) AS (VALUES
    ('PKA', '[RS][KR][T][S]', 'Kinase'), ('PKC', '[KR][ST]', 'Kinase'),
    ('CDK', '[ST]P[KR]', 'Kinase'), ('MAPK', 'P[TS]P', 'Kinase'),
    ('CK1', '[ST][ST][ST]', 'Kinase'), ('ATM/ATR', 'SQ[TQ]', 'Kinase'),
    ('DUB', 'G[GST][GST]', 'Ubiquitination'), ('UBA', 'LAL', 'Ubiquitination'),
    ('SUMO', '[VIL][K][DE]', 'SUMOylation'), ('KAc', 'K[A-V]', 'Acetylation'),
    ('SH3', '[RK]{2,3}[PL][AP]', 'Structural'), ('SH2', 'Y[ED]', 'Structural'),
    ('WW', 'PP[PY]', 'Structural')
)
SELECT *, true AS built_in FROM built_in
UNION ALL
SELECT motif, regex, motif_role, false FROM motif_library ANTI JOIN built_in USING (motif)
