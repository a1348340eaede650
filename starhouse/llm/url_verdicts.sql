WITH
rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           regexp_replace(split_part(host, '@', -1), '\.?(:\d*)?$', '') AS bare_host
    FROM pages
)
SELECT page_id, host, path, written.rule, coalesce(written.verdict, meant.verdict, 'allow') AS verdict
FROM parts,
LATERAL (
    SELECT arg_max(domain || prefix, length(domain || prefix)) AS rule,
           arg_max(verdict, length(domain || prefix)) AS verdict
    FROM rules WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) written,
LATERAL (
    SELECT arg_max(verdict, length(domain || prefix)) AS verdict
    FROM rules WHERE ends_with('.' || bare_host, '.' || domain) AND starts_with(if(path = '', '/', path), prefix)
) meant
