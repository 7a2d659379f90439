-- Session-pack charges of direct or coparticipation contracts.
SELECT b.id, b.contract_id, b.value, CAST(timezone('America/Sao_Paulo', b.charge_date) AS DATE) AS local_date
FROM business_charges b JOIN contracts k ON b.contract_id = k.id
WHERE b.charge_type LIKE 'session_pack' AND k.contract_type IN ('direct', 'coparticipation')
