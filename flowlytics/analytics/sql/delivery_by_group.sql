SELECT group_name,
       date_trunc('month', make_timestamp(epoch_us(created_on)) - to_hours(6))::DATE AS local_month,
       count(*) AS outgoing, count(*) FILTER (has_failed) AS failed,
       count(DISTINCT contact_uuid) FILTER (has_failed) AS failed_contacts,
       failed / outgoing AS failure_rate
FROM {{distinct_messages}} JOIN {{stored_memberships}} USING (contact_uuid)
WHERE direction = 'out'
GROUP BY group_name, local_month
