-- Each request of the log once, with its worker's role and what its title says.
SELECT DISTINCT *,
       CASE WHEN starts_with(worker, 'Crawler') THEN 'crawler' ELSE 'scraper' END AS role,
       contains(title, 'Je bent bijna op de pagina die') IS TRUE AS captcha,
       contains(title, 'Storing') IS TRUE AS outage,
       captcha OR (status IN (403, 429)) IS TRUE AS blocked
FROM fetch_log
