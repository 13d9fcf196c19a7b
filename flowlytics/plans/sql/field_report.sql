SELECT row_id, numero AS report_no, clues,
       translate(nombre_de_clinica, 'áéíóúñÁÉÍÓÚÑ$ª', 'aeiounaeioun') AS nombre_de_clinica,
       fecha, iniciales, se_hizo AS capacitacion, por_que_no AS capacitacion_why,
       empezo_alta AS cap_mialta_started, empezo_prueba AS cap_miprueba_started,
       problemas_senal AS cap_connect_pbs, se_resolvio AS cap_connect_pbs_resolved,
       translate(que_hicieron, 'áéíóúñÁÉÍÓÚÑ$ª', 'aeiounaeioun') AS connect_pbs_nres_action,
       num_asistentes AS attendance, num_vocales AS attendance_vocaux, num_altas AS mialta_finished,
       num_altas_vocales AS mialta_vocaux, num_celulares AS phones_delivered,
       translate(observaciones, 'áéíóúñÁÉÍÓÚÑ$ª', 'aeiounaeioun') AS observaciones
FROM (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM field_reports)
WHERE fecha = '06/05/2016'
