FROM commits
WHERE committed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND committed_at <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
ORDER BY committed_at DESC, sha
