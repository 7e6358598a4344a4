SELECT username, 'admin' AS user_role, NULL::VARCHAR AS seniority FROM admins
UNION ALL
SELECT username, 'developer', seniority FROM developers
