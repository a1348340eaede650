SELECT DISTINCT * FROM audit_log WHERE acted_at::DATE BETWEEN DATE '2024-02-15' AND DATE '2025-08-14'
