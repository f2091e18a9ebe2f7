WITH url_rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), blocked_domains(domain) AS (
    VALUES ('ads-track.example.com'), ('adult-x.example.net'), ('casino-win.example.com'),
           ('cheap-pills.example.com'), ('free-bets.example.com'), ('spam-farm.example.com')
), parsed_urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(verdict, if(EXISTS (FROM blocked_domains WHERE suffix('.' || host, '.' || domain)),
                            'block', 'allow')) AS verdict
FROM parsed_urls
LEFT JOIN url_rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
