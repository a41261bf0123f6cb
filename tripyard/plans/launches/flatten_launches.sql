SELECT id, flight_number, name, launched_at AS date_utc, upcoming, success, rocket, launchpad,
       details,
       fairings.recovered AS fairings__recovered, links.patch.small AS links__patch__small,
       links.patch.large AS links__patch__large, links.webcast AS links__webcast
FROM {{dated_launches}}
